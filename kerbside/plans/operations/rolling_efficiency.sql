-- uses: flat_events
WITH observed AS (
    SELECT
        date_trunc('minute', "timestamp") AS minute_start,
        avg(actual_duration_minutes / estimated_duration_minutes) AS minute_ratio
    FROM flat_events
    WHERE event_type = 'RIDE_COMPLETED' AND estimated_duration_minutes > 0
    GROUP BY ALL
), every_minute AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM observed
)
SELECT minute_start, minute_ratio, avg(minute_ratio) OVER (ORDER BY minute_start ROWS 14 PRECEDING) AS rolling_ratio
FROM every_minute LEFT JOIN observed USING (minute_start)
