-- uses: unique_events
WITH features AS (
    SELECT
        event_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
        if(traffic_level IS NULL, NULL, dense_rank() OVER (ORDER BY traffic_level NULLS LAST) - 1)::INTEGER
            AS traffic_code,
        distance_km, estimated_duration_minutes, actual_duration_minutes, estimated_delay_minutes, driver_speed_kmh,
        month("timestamp")::INTEGER AS month, day("timestamp")::INTEGER AS day, hour("timestamp")::INTEGER AS hour,
        (isodow("timestamp") - 1)::INTEGER AS day_of_week
    FROM unique_events
    WHERE event_type = 'RIDE_COMPLETED'
)
SELECT event_id, coalesce(COLUMNS(* EXCLUDE (event_id)), -100) FROM features
