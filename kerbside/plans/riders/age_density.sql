-- uses: everyone
WITH spreads AS (
    SELECT
        population, stddev_samp(age) * count(age) ^ -0.2 AS bandwidth,
        min(age) - 3 * bandwidth AS first_age, max(age) + 3 * bandwidth AS last_age
    FROM everyone
    GROUP BY population
    HAVING min(age) < max(age)
), grid AS (
    SELECT population, bandwidth, point, first_age + (last_age - first_age) * point / 199 AS age
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM spreads)
)
SELECT
    population, point, grid.age,
    avg(exp(-0.5 * ((grid.age - everyone.age) / bandwidth) ^ 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN everyone USING (population)
GROUP BY population, point, grid.age
