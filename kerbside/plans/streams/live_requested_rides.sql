-- uses: flat_events
SELECT * FROM flat_events WHERE event_type = 'RIDE_REQUESTED'
