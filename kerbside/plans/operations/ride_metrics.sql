-- uses: flat_events
WITH waits AS (
    SELECT (epoch_us(started."timestamp") - epoch_us(requested."timestamp")) / 60e6 AS wait_minutes
    FROM (FROM flat_events WHERE event_type = 'RIDE_STARTED') AS started
    ASOF JOIN (FROM flat_events WHERE event_type = 'RIDE_REQUESTED') AS requested
        ON started.ride_id = requested.ride_id AND started."timestamp" >= requested."timestamp"
)
SELECT
    count(DISTINCT ride_id) FILTER (event_type IN ('DRIVER_ASSIGNED', 'DRIVER_ARRIVED', 'RIDE_STARTED'))
        AS active_rides,
    count(*) FILTER (event_type = 'RIDE_REQUESTED') AS requested_rides,
    count(*) FILTER (event_type = 'RIDE_COMPLETED') AS completed_rides,
    count(*) FILTER (event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS canceled_rides,
    coalesce(100 * canceled_rides / nullif(requested_rides, 0), 0) AS cancellation_pct,
    coalesce(100 * (requested_rides - canceled_rides) / nullif(requested_rides, 0), 0) AS acceptance_pct,
    avg(driver_to_user_rating) AS avg_user_rating,
    avg(user_to_driver_rating) AS avg_driver_rating,
    avg(actual_duration_minutes) FILTER (event_type = 'RIDE_COMPLETED') AS avg_duration,
    avg(distance_km) FILTER (event_type = 'RIDE_COMPLETED') AS avg_distance,
    (SELECT coalesce(avg(wait_minutes), 0) FROM waits) AS avg_wait_minutes
FROM flat_events
