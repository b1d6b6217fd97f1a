WITH measures AS (
    SELECT vehicle_powertrain, unnest(['rating', 'money_earned']) AS measure, unnest([rating, money_earned]) AS value
    FROM drivers_static JOIN drivers_dynamic USING (driver_id)
), observed AS (
    SELECT * FROM measures WHERE vehicle_powertrain IS NOT NULL AND value IS NOT NULL
), boxed AS (
    SELECT
        *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3
    FROM observed
    WINDOW box AS (PARTITION BY vehicle_powertrain, measure)
)
SELECT
    vehicle_powertrain, measure, q1, median, q3,
    least(min(value) FILTER (is_usual), q1) AS lower_whisker,
    greatest(max(value) FILTER (is_usual), q3) AS upper_whisker,
    count(*) AS observations, count(*) FILTER (NOT is_usual) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_usual FROM boxed)
GROUP BY vehicle_powertrain, measure, q1, median, q3
