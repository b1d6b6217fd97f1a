-- uses: flat_events
WITH measured AS (
    SELECT
        user_id, age, gender, count(DISTINCT ride_id) AS total_rides,
        bool_or(event_type = 'RIDE_COMPLETED') AS has_completed,
        if(has_completed, avg(distance_km) FILTER (event_type = 'RIDE_COMPLETED'), 0) AS avg_distance,
        if(has_completed, avg(actual_duration_minutes) FILTER (event_type = 'RIDE_COMPLETED'), 0) AS avg_duration,
        (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS whole_days,
        if(count(event_id) < 2, 0, total_rides / greatest(1, (whole_days + 1) / 7)) AS frequency
    FROM users_static LEFT JOIN flat_events USING (user_id)
    GROUP BY user_id, age, gender
)
SELECT
    user_id, total_rides, avg_distance, avg_duration, frequency,
    CASE
        WHEN frequency >= 2.5 AND avg_distance < 10 AND avg_duration < 20
            THEN if(age < 40 AND gender IN ('Male', 'Female'), 'Young ' || gender, 'Regular') || ' Commuters'
        WHEN avg_distance > 15 THEN if(age > 50, 'Senior ', '') || 'Long-distance Travelers'
        WHEN total_rides < 5 OR frequency < 0.5 THEN 'Occasional Riders'
        ELSE 'Average Users'
    END AS segment
FROM measured
