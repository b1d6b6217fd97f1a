SELECT ride_id FROM ride_events WHERE event_type = 'RIDE_REQUESTED'
INTERSECT
SELECT ride_id FROM ride_events WHERE event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')
