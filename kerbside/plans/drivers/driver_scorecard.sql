-- uses: flat_events, leg_pairs
WITH rated AS (
    SELECT
        driver_id, avg(user_to_driver_rating) AS avg_rating,
        count(DISTINCT ride_id) FILTER (event_type = 'RIDE_COMPLETED') AS completions
    FROM flat_events
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
    HAVING avg_rating IS NOT NULL
), timed AS (
    SELECT
        driver_id,
        avg(elapsed_seconds) FILTER (leg = 'response') AS avg_response_seconds,
        avg(elapsed_seconds / 60) FILTER (leg = 'trip') AS avg_trip_minutes
    FROM leg_pairs
    GROUP BY driver_id
)
SELECT
    driver_id, avg_rating,
    CASE WHEN avg_rating >= 4.5 THEN 'Gold' WHEN avg_rating >= 4 THEN 'Silver' ELSE 'Bronze' END AS tier,
    avg_response_seconds, nullif(completions, 0) AS completed_rides, avg_trip_minutes
FROM rated LEFT JOIN timed USING (driver_id)
