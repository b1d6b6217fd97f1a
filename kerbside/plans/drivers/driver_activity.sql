-- uses: flat_events
SELECT
    driver_id, count(*) AS no_of_rides,
    coalesce(avg(user_to_driver_rating), 0) AS rating,
    coalesce(sum(total_fare) FILTER (event_type = 'RIDE_COMPLETED'), 0) AS total_fare,
    avg(contains(event_type, 'CANCELED')::INTEGER) AS cancellation_rate
FROM flat_events
WHERE driver_id IS NOT NULL
GROUP BY driver_id
