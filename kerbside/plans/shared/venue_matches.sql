-- uses: unique_events, timed_venues
-- Every event and venue row where exactly one end of the ride is at the venue.
SELECT
    event_id, name, type, event_start,
    coalesce(abs(pickup_latitude - latitude) <= 0.004949 AND abs(pickup_longitude - longitude) <= 0.00059, false)
        AS at_pickup,
    coalesce(abs(dropoff_latitude - latitude) <= 0.004949 AND abs(dropoff_longitude - longitude) <= 0.00059, false)
        AS at_dropoff,
    pickup_latitude + pickup_longitude + dropoff_latitude + dropoff_longitude IS NOT NULL AS is_located,
    ride_id, event_type, "timestamp", start_text, arrivals_start, arrivals_end, departures_start, departures_end
FROM unique_events
JOIN timed_venues ON least(abs(pickup_longitude - longitude), abs(dropoff_longitude - longitude)) <= 0.00059
WHERE at_pickup <> at_dropoff
