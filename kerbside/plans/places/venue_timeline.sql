-- uses: timed_venues
SELECT
    (rank() OVER (ORDER BY arrivals_start NULLS FIRST))::INTEGER AS timeline_rank,
    name, venue_zone, event_start, event_end, arrivals_start, arrivals_end, departures_start, departures_end,
    arrival_rides, departure_rides,
    if(estimated_attendees > 0, arrival_rides / estimated_attendees, NULL) AS conversion_ratio,
    coalesce(moment BETWEEN arrivals_start AND departures_end, false) AS is_active,
    coalesce(event_start BETWEEN moment AND moment + INTERVAL 1 HOUR, false) AS starts_soon,
    coalesce(event_end BETWEEN moment AND moment + INTERVAL 1 HOUR, false) AS ends_soon
FROM (SELECT *, TIMESTAMP '2025-03-22 18:30:00' AS moment FROM timed_venues)
