-- uses: emissions
SELECT
    floor(pickup_latitude * 200)::BIGINT AS cell_lat, floor(pickup_longitude * 200)::BIGINT AS cell_lon,
    count(*) AS completions, sum(grams) AS total_grams
FROM emissions
WHERE distance_km IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
GROUP BY ALL
