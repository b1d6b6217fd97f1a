-- uses: flat_events
SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (event_type = 'RIDE_CANCELED_BY_USER') AS user_cancellations,
    count(*) FILTER (event_type = 'RIDE_CANCELED_BY_DRIVER') AS driver_cancellations,
    avg(actual_duration_minutes) FILTER (event_type = 'RIDE_COMPLETED') AS avg_ride_duration,
    sum(total_fare) FILTER (event_type = 'RIDE_COMPLETED') AS total_revenue,
    avg(surge_multiplier) AS avg_surge,
    avg(user_to_driver_rating) FILTER (is_rating) AS avg_user_to_driver_rating,
    avg(driver_to_user_rating) FILTER (is_rating) AS avg_driver_to_user_rating
FROM (
    SELECT
        *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
        event_type IN ('USER_RATED_DRIVER', 'DRIVER_RATED_USER') AS is_rating
    FROM flat_events
)
GROUP BY window_start
