-- uses: flat_events
SELECT metric, window_start, window_start + width AS window_end, count(*) AS event_count
FROM (
    SELECT metric, width, time_bucket(width, "timestamp") AS window_start
    FROM flat_events JOIN (
        VALUES ('requests', 'RIDE_REQUESTED', INTERVAL 1 HOUR), ('completions', 'RIDE_COMPLETED', INTERVAL 1 MINUTE)
    ) AS metrics (metric, event_type, width) USING (event_type)
)
GROUP BY metric, window_start, width
