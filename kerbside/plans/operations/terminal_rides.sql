SELECT ride_id FROM ride_events WHERE event_type = 'RIDE_COMPLETED'
UNION
SELECT ride_id FROM ride_events WHERE event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')
