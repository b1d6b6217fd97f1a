-- uses: first_events, timed_disruptions, timed_venues
WITH rides AS (
    SELECT ride_id, request."timestamp" AS requested_at, completion.distance_km, completion.actual_duration_minutes
    FROM first_events AS request JOIN first_events AS completion USING (ride_id)
    WHERE request.event_type = 'RIDE_REQUESTED' AND completion.event_type = 'RIDE_COMPLETED'
), factors AS (
    SELECT
        *,
        (
            SELECT factor FROM calendar_factors
            WHERE curve = if(isodow(requested_at) > 5, 'traffic_weekend', 'traffic_weekday')
                AND slot = hour(requested_at)
        ) AS by_hour,
        (SELECT factor FROM calendar_factors WHERE curve = 'traffic_day' AND slot = isodow(requested_at) - 1) AS by_day,
        (
            SELECT max(if(severity = 'severe', 2, if(weather_type = 'snow', 1.5, if(weather_type = 'rain', 1.2, 1))))
            FROM timed_disruptions WHERE type = 'weather' AND event_start::DATE = requested_at::DATE
        ) AS by_weather,
        (
            SELECT product(CASE type WHEN 'concert' THEN 1.8 WHEN 'sports' THEN 2.2 END)
            FROM (SELECT DISTINCT * FROM timed_venues) WHERE requested_at BETWEEN arrivals_start AND departures_end
        ) AS by_venues
    FROM rides
)
SELECT
    ride_id,
    least(
        greatest(coalesce(by_hour, 1) * coalesce(by_day, 1) * coalesce(by_weather, 1) * coalesce(by_venues, 1), 0.05), 1
    ) AS expected_level,
    CASE
        WHEN expected_level < 0.3 THEN 'LOW' WHEN expected_level < 0.6 THEN 'MEDIUM'
        WHEN expected_level < 0.8 THEN 'HIGH' ELSE 'SEVERE'
    END AS expected_traffic,
    2 * distance_km * (1 + 1.5 * expected_level) AS expected_minutes,
    actual_duration_minutes AS actual_minutes
FROM factors
