-- uses: emissions
WITH completions AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, ride_id, grams FROM emissions
), every_hour AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM completions
)
SELECT
    hour_start, coalesce(sum(grams), 0) AS total_grams, count(DISTINCT ride_id) AS rides,
    total_grams / nullif(rides, 0) AS grams_per_ride
FROM every_hour LEFT JOIN completions USING (hour_start)
GROUP BY hour_start
