-- uses: flat_events
SELECT
    ride_id,
    bool_or(event_type = 'RIDE_REQUESTED') AS is_requested,
    bool_or(event_type IN ('DRIVER_ASSIGNED', 'RIDE_STARTED')) AS is_accepted,
    bool_or(event_type = 'RIDE_STARTED') AS is_started,
    bool_or(event_type = 'RIDE_COMPLETED') AS is_completed,
    bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS is_cancelled,
    is_completed OR is_cancelled AS has_ended,
    min("timestamp") AS first_event_at,
    max("timestamp") AS last_event_at
FROM flat_events
GROUP BY ride_id
