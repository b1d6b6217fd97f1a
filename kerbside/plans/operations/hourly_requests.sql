-- uses: flat_events
WITH requests AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, ride_id FROM flat_events WHERE event_type = 'RIDE_REQUESTED'
), every_hour AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM requests
)
SELECT
    hour_start, strftime(hour_start, '%Y-%m-%d %H:00') AS hour_label,
    count(DISTINCT ride_id) AS rides, count(ride_id) AS request_rows
FROM every_hour LEFT JOIN requests USING (hour_start)
GROUP BY hour_start
