-- uses: flat_events
SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS completions, avg(total_fare) AS avg_total_fare
FROM (
    SELECT total_fare, date_trunc('minute', "timestamp") - to_minutes(unnest(range(5))) AS window_start
    FROM flat_events
    WHERE event_type = 'RIDE_COMPLETED' AND total_fare IS NOT NULL
)
GROUP BY window_start
