-- uses: topic_events
WITH judged AS (
    SELECT *, coalesce("timestamp" < max("timestamp") OVER earlier - INTERVAL 20 SECOND, false) AS is_late
    FROM topic_events
    WINDOW earlier AS (ORDER BY time_bucket(INTERVAL 10 SECOND, enqueued_at) RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT
    user_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS total_rides,
    avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km,
    avg(pickup_latitude) AS avg_pickup_latitude, avg(pickup_longitude) AS avg_pickup_longitude,
    avg(dropoff_latitude) AS avg_dropoff_latitude, avg(dropoff_longitude) AS avg_dropoff_longitude,
    var_samp(distance_km) AS distance_variance, var_samp(hour("timestamp")) AS hour_variance,
    age, gender, signup_date, (SELECT count(*) FROM judged WHERE is_late) AS dropped_events
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start FROM judged WHERE NOT is_late)
LEFT JOIN users_static USING (user_id)
GROUP BY user_id, window_start, age, gender, signup_date
