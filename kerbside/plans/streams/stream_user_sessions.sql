-- uses: flat_events
WITH marked AS (
    SELECT
        *, "timestamp" > lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") + INTERVAL 3 MINUTE AS opens
    FROM flat_events
)
SELECT
    user_id, min("timestamp") AS session_start, max("timestamp") + INTERVAL 3 MINUTE AS session_end,
    count(*) AS event_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session_number FROM marked)
GROUP BY user_id, session_number
