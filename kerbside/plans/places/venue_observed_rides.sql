-- uses: timed_venues, venue_matches
WITH planned AS (
    SELECT name, start_text, max(arrival_rides) AS planned_arrivals, max(departure_rides) AS planned_departures
    FROM timed_venues
    GROUP BY ALL
), observed AS (
    SELECT
        name, start_text,
        count(DISTINCT ride_id) FILTER (at_dropoff AND "timestamp" BETWEEN arrivals_start AND arrivals_end) AS arrived,
        count(DISTINCT ride_id) FILTER (at_pickup AND "timestamp" BETWEEN departures_start AND departures_end)
            AS departed
    FROM venue_matches
    WHERE event_type = 'RIDE_REQUESTED'
    GROUP BY ALL
)
SELECT
    name, start_text AS event_start, planned_arrivals, planned_departures,
    coalesce(arrived, 0) AS observed_arrivals, coalesce(departed, 0) AS observed_departures
FROM planned LEFT JOIN observed USING (name, start_text)
