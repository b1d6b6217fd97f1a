-- uses: user_profiles
WITH coded AS (
    SELECT * REPLACE (
        dense_rank() OVER (ORDER BY most_common_event) - 1 AS most_common_event,
        if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender NULLS LAST) - 1) AS gender
    )
    FROM user_profiles
    WHERE total_rides IS NOT NULL AND user_id IN (SELECT user_id FROM users_static)
), raw_values AS (
    UNPIVOT (SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id))::DOUBLE, -1) FROM coded)
    ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE raw_value
)
SELECT
    user_id, feature, raw_value,
    if(
        stddev_pop(raw_value) OVER everyone < 1e-10, 0,
        (raw_value - avg(raw_value) OVER everyone) / stddev_pop(raw_value) OVER everyone
    ) AS scaled_value
FROM raw_values
WINDOW everyone AS (PARTITION BY feature)
