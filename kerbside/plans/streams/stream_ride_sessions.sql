-- uses: flat_events
WITH marked AS (
    SELECT
        *, "timestamp" > lag("timestamp") OVER (PARTITION BY ride_id ORDER BY "timestamp") + INTERVAL 2 MINUTE AS opens
    FROM flat_events
)
SELECT
    ride_id, min("timestamp") AS session_start, max("timestamp") + INTERVAL 2 MINUTE AS session_end,
    count(*) AS event_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ride_id ORDER BY "timestamp") AS session_number FROM marked)
GROUP BY ride_id, session_number
