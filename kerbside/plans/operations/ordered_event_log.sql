-- uses: flat_events
SELECT
    log_position,
    row_number() OVER (PARTITION BY ride_id ORDER BY log_position) AS ride_position,
    event_id, ride_id, "timestamp",
    "timestamp"::DATE AS event_date, hour("timestamp")::INTEGER AS hour, dayname("timestamp") AS day_name
FROM (SELECT *, row_number() OVER (ORDER BY "timestamp", event_id) AS log_position FROM flat_events)
