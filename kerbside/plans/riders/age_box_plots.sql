-- uses: everyone
WITH observed AS (
    SELECT population, gender, age::DOUBLE AS value FROM everyone WHERE gender IS NOT NULL AND age IS NOT NULL
), boxed AS (
    SELECT
        *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3
    FROM observed
    WINDOW box AS (PARTITION BY population, gender)
)
SELECT
    population, gender, q1, median, q3,
    least(min(value) FILTER (is_usual), q1) AS lower_whisker,
    greatest(max(value) FILTER (is_usual), q3) AS upper_whisker,
    count(*) AS observations, count(*) FILTER (NOT is_usual) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_usual FROM boxed)
GROUP BY population, gender, q1, median, q3
