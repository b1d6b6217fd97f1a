-- uses: emissions
SELECT
    date_trunc('hour', "timestamp") AS hour_start, powertrain,
    count(*) AS completions, sum(grams) AS total_grams, total_grams / 25000 AS trees
FROM emissions
GROUP BY hour_start, powertrain
