-- uses: flat_events
SELECT
    user_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS total_rides,
    avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km,
    avg(pickup_latitude) AS avg_pickup_latitude, avg(pickup_longitude) AS avg_pickup_longitude,
    avg(dropoff_latitude) AS avg_dropoff_latitude, avg(dropoff_longitude) AS avg_dropoff_longitude,
    var_samp(distance_km) AS distance_variance, var_samp(hour("timestamp")) AS hour_variance,
    age, gender, signup_date
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start FROM flat_events)
LEFT JOIN users_static USING (user_id)
GROUP BY user_id, window_start, age, gender, signup_date
