-- uses: flat_events
SELECT * FROM flat_events
QUALIFY row_number() OVER (PARTITION BY ride_id, event_type ORDER BY "timestamp", event_id) = 1
