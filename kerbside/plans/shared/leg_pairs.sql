-- uses: flat_events
SELECT
    leg, opening.ride_id, opening.event_id AS from_event_id, closing.event_id AS to_event_id,
    if(leg = 'response', closing.driver_id, opening.driver_id) AS driver_id,
    (epoch_us(closing."timestamp") - epoch_us(opening."timestamp")) / 1e6 AS elapsed_seconds,
    (floor(epoch(closing."timestamp")) - floor(epoch(opening."timestamp")))::BIGINT AS whole_seconds
FROM (
    VALUES
        ('response', 'RIDE_REQUESTED', 'DRIVER_ASSIGNED'),
        ('trip', 'RIDE_STARTED', 'RIDE_COMPLETED'),
        ('payment', 'RIDE_STARTED', 'PAYMENT_COMPLETED')
) AS legs (leg, from_step, to_step)
JOIN flat_events AS opening ON opening.event_type = from_step
JOIN flat_events AS closing ON closing.event_type = to_step AND closing.ride_id = opening.ride_id
