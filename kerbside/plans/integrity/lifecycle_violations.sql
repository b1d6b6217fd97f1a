-- uses: unique_events
WITH allowed (step, follower) AS (
    VALUES
        ('RIDE_REQUESTED', 'DRIVER_ASSIGNED'), ('RIDE_REQUESTED', 'RIDE_CANCELED_BY_USER'),
        ('RIDE_REQUESTED', 'RIDE_CANCELED_BY_SYSTEM'), ('DRIVER_ASSIGNED', 'DRIVER_ARRIVED'),
        ('DRIVER_ASSIGNED', 'RIDE_CANCELED_BY_DRIVER'), ('DRIVER_ARRIVED', 'RIDE_STARTED'),
        ('RIDE_STARTED', 'RIDE_COMPLETED'), ('RIDE_COMPLETED', 'PAYMENT_COMPLETED'),
        ('PAYMENT_COMPLETED', 'USER_RATED_DRIVER'), ('PAYMENT_COMPLETED', 'DRIVER_RATED_USER'),
        ('USER_RATED_DRIVER', 'DRIVER_RATED_USER')
), known_types AS (
    SELECT step FROM allowed UNION SELECT follower FROM allowed
), ordered AS (
    SELECT *, lag(event_type) OVER (PARTITION BY ride_id ORDER BY "timestamp", event_id) AS previous_type
    FROM unique_events
    WHERE event_type IN (FROM known_types)
)
SELECT
    event_id, ride_id, event_type,
    if(previous_type IS NULL, 'no_request', 'bad_transition') AS violation, previous_type
FROM ordered ANTI JOIN allowed ON step = previous_type AND follower = event_type
WHERE previous_type IS NOT NULL OR event_type <> 'RIDE_REQUESTED'
UNION ALL
SELECT event_id, ride_id, event_type, 'unknown_type', NULL FROM unique_events WHERE event_type NOT IN (FROM known_types)
