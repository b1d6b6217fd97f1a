-- uses: first_events
WITH rides AS (
    SELECT
        min(user_id) FILTER (event_type = 'DRIVER_ASSIGNED') AS user_id,
        min(driver_id) FILTER (event_type = 'DRIVER_ASSIGNED') AS driver_id,
        min("timestamp") FILTER (event_type = 'RIDE_REQUESTED') AS requested_at,
        min("timestamp") FILTER (event_type = 'DRIVER_ASSIGNED') AS assigned_at,
        assigned_at BETWEEN requested_at AND requested_at + INTERVAL 8 SECOND
            AND bool_or(event_type = 'USER_RATED_DRIVER' AND user_to_driver_rating = 5)
            AND bool_or(event_type = 'DRIVER_RATED_USER' AND driver_to_user_rating = 5) AS is_suspicious
    FROM first_events
    GROUP BY ride_id
)
SELECT
    user_id, driver_id, count(*) FILTER (is_suspicious) AS suspicious_rides, count(*) AS shared_rides,
    min(requested_at) FILTER (is_suspicious) AS first_at, max(requested_at) FILTER (is_suspicious) AS last_at
FROM rides
WHERE driver_id IS NOT NULL
GROUP BY user_id, driver_id
HAVING suspicious_rides >= 3
