-- uses: everyone
WITH members AS (
    SELECT population, false AS is_total, gender, id, age FROM everyone WHERE gender IS NOT NULL
    UNION ALL
    SELECT population, true, 'All', id, age
    FROM (VALUES ('users'), ('drivers')) AS populations (population) LEFT JOIN everyone USING (population)
)
SELECT
    population, is_total, gender, count(id) AS people,
    if(is_total, NULL, 100 * count(id) / sum(count(id)) OVER (PARTITION BY population, is_total)) AS share_pct,
    avg(age) AS avg_age, median(age::DOUBLE) AS median_age, stddev_samp(age) AS sd_age,
    min(age) AS min_age, max(age) AS max_age
FROM members
GROUP BY population, is_total, gender
