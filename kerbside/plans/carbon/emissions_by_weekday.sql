-- uses: emissions
WITH daily AS (
    SELECT date_trunc('day', "timestamp") AS midnight, sum(grams) AS grams FROM emissions GROUP BY ALL
), every_day AS (
    SELECT unnest(generate_series(min(midnight), max(midnight), INTERVAL 1 DAY)) AS midnight FROM daily
)
SELECT
    day_name, coalesce(sum(grams), 0) AS total_grams, count(midnight) AS calendar_days,
    total_grams / nullif(calendar_days, 0) AS avg_daily_grams
FROM unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekdays (day_name)
LEFT JOIN every_day ON dayname(midnight) = day_name
LEFT JOIN daily USING (midnight)
GROUP BY day_name
