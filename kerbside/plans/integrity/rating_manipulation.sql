-- uses: first_events
WITH mutual AS (
    SELECT by_user.user_id, by_user.user_to_driver_rating AS given, by_driver.driver_to_user_rating AS received
    FROM first_events AS by_user JOIN first_events AS by_driver USING (ride_id)
    WHERE by_user.event_type = 'USER_RATED_DRIVER' AND by_driver.event_type = 'DRIVER_RATED_USER'
)
SELECT
    user_id, count(*) AS rated_rides,
    count(*) FILTER (given = 5 AND received = 5) AS both_five, count(*) FILTER (given = 1 AND received = 1) AS both_one,
    (both_five + both_one) / rated_rides AS extreme_share
FROM mutual
WHERE given IS NOT NULL AND received IS NOT NULL
GROUP BY user_id
HAVING both_five + both_one >= 3 AND extreme_share >= 0.5
