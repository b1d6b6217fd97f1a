-- uses: flat_events
SELECT DISTINCT * FROM flat_events
