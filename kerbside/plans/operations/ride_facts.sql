-- uses: flat_events, first_events
WITH people AS (
    SELECT
        ride_id,
        count(DISTINCT event_id) AS event_count,
        first(user_id ORDER BY "timestamp", event_id) AS user_id,
        last(driver_id ORDER BY "timestamp", event_id) FILTER (driver_id IS NOT NULL) AS driver_id
    FROM flat_events
    GROUP BY ride_id
), steps AS (
    SELECT
        ride_id,
        min("timestamp") FILTER (event_type = 'RIDE_REQUESTED') AS requested_at,
        min("timestamp") FILTER (event_type = 'DRIVER_ASSIGNED') AS assigned_at,
        min("timestamp") FILTER (event_type = 'DRIVER_ARRIVED') AS arrived_at,
        min("timestamp") FILTER (event_type = 'RIDE_STARTED') AS started_at,
        min("timestamp") FILTER (event_type = 'RIDE_COMPLETED') AS completed_at,
        min("timestamp") FILTER (event_type = 'PAYMENT_COMPLETED') AS paid_at,
        min("timestamp") FILTER (event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS canceled_at,
        min(distance_km) FILTER (event_type = 'RIDE_COMPLETED') AS distance_km,
        min(total_fare) FILTER (event_type = 'RIDE_COMPLETED') AS total_fare,
        min(user_to_driver_rating) FILTER (event_type = 'USER_RATED_DRIVER') AS user_to_driver_rating,
        min(driver_to_user_rating) FILTER (event_type = 'DRIVER_RATED_USER') AS driver_to_user_rating
    FROM first_events
    GROUP BY ride_id
)
SELECT * FROM people JOIN steps USING (ride_id)
