-- uses: emissions
WITH boxed AS (
    SELECT
        grams, hour("timestamp") IN (7, 8, 9, 17, 18, 19) AS at_peak,
        pickup_latitude BETWEEN 40.40 AND 40.43 AND pickup_longitude BETWEEN -3.71 AND -3.68 AS downtown,
        pickup_latitude BETWEEN 40.46 AND 40.50 AND pickup_longitude BETWEEN -3.57 AND -3.54 AS airport,
        pickup_latitude BETWEEN 40.42 AND 40.45 AND pickup_longitude BETWEEN -3.69 AND -3.67 AS business,
        pickup_latitude + pickup_longitude IS NOT NULL AND NOT (downtown OR airport OR business) AS suburbs
    FROM emissions
), members AS (
    SELECT area, grams, at_peak, quantile_cont(grams, 0.95) OVER (PARTITION BY area) AS spike_limit
    FROM (VALUES ('Downtown'), ('Airport'), ('Business District'), ('Suburbs'), ('All Areas')) AS areas (area)
    LEFT JOIN boxed ON CASE area
        WHEN 'Downtown' THEN downtown WHEN 'Airport' THEN airport WHEN 'Business District' THEN business
        WHEN 'Suburbs' THEN suburbs ELSE true
    END
)
SELECT
    area, count(grams) AS rides, coalesce(sum(grams), 0) AS total_grams, coalesce(avg(grams), 0) AS avg_grams,
    total_grams / 1000000 AS tonnes, total_grams / 25000 AS trees,
    coalesce(avg(grams) FILTER (at_peak), 0) AS peak_avg_grams,
    coalesce(avg(grams) FILTER (NOT at_peak), 0) AS offpeak_avg_grams,
    if(offpeak_avg_grams > 0, 100 * (peak_avg_grams / offpeak_avg_grams - 1), 0) AS peak_diff_pct,
    -- Interpolating between two equal values may come out a hair below them.
    count(*) FILTER (grams > spike_limit + 1e-9) AS spike_rides
FROM members
GROUP BY area
