-- uses: emissions
WITH labelled AS (
    SELECT coalesce(vehicle_type, 'Unknown') AS class, if(grams_per_km = 180, 'Unknown', powertrain) AS engine, grams
    FROM emissions
)
SELECT
    (2 - grouping(class) - grouping(engine))::INTEGER AS depth,
    coalesce(class, 'All') AS vehicle_type, coalesce(engine, 'All') AS powertrain,
    count(*) AS completions, coalesce(sum(grams), 0) AS total_grams
FROM labelled
GROUP BY ROLLUP (class, engine)
