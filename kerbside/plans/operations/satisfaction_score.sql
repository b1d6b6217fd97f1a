-- uses: flat_events, ride_status_counts
WITH observed AS (
    SELECT
        (SELECT avg(user_to_driver_rating) FROM flat_events) AS avg_rating,
        avg(actual_duration_minutes / estimated_duration_minutes) AS avg_ratio,
        coalesce(avg(if(actual_duration_minutes <= estimated_duration_minutes, 100, 0)), 0) AS on_time_pct,
        (SELECT cancellation_rate FROM ride_status_counts) AS cancellation_rate
    FROM flat_events
    WHERE event_type = 'RIDE_COMPLETED' AND estimated_duration_minutes > 0
)
SELECT
    *,
    (avg_rating - 1) / 4 AS rating_score,
    if(avg_ratio IS NULL, NULL, least(greatest(2 - avg_ratio, 0), 1)) AS duration_score,
    greatest(1 - 2 * cancellation_rate, 0) AS cancellation_score,
    0.4 * rating_score + 0.3 * duration_score + 0.3 * cancellation_score AS composite_score
FROM observed
