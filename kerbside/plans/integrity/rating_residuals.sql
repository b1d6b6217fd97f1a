-- uses: unique_events
WITH predicted AS (
    SELECT
        event_id, driver_id, user_to_driver_rating AS actual_rating,
        5 - CASE
            WHEN estimated_duration_minutes <= 0 THEN 0
            WHEN actual_duration_minutes > 1.3 * estimated_duration_minutes THEN 1
            WHEN actual_duration_minutes > 1.1 * estimated_duration_minutes THEN 0.5
            ELSE 0
        END
        - CASE traffic_level WHEN 'MEDIUM' THEN 0.5 WHEN 'HIGH' THEN 1 WHEN 'SEVERE' THEN 1.5 ELSE 0 END
        - (coalesce(surge_multiplier, 1)::DECIMAL(18, 2) - 1) * 0.5
        + (coalesce(rating, 4.5)::DECIMAL(18, 2) - 4.5) * 0.5 AS stars
    FROM unique_events LEFT JOIN drivers_dynamic USING (driver_id)
    WHERE event_type = 'USER_RATED_DRIVER' AND user_to_driver_rating IS NOT NULL
)
SELECT
    event_id, driver_id, actual_rating,
    round_even((2 * least(greatest(stars, 1), 5))::DOUBLE, 0) / 2 AS expected_rating,
    actual_rating - expected_rating AS residual
FROM predicted
