-- uses: emissions
SELECT
    count(*) AS observations,
    if(count(DISTINCT delay) > 1 AND count(DISTINCT grams) > 1, corr(grams, delay), NULL) AS correlation,
    if(count(DISTINCT delay) > 1, regr_slope(grams, delay), NULL) AS slope,
    avg(grams) - slope * avg(delay) AS intercept
FROM (SELECT grams, estimated_delay_minutes AS delay FROM emissions WHERE distance_km IS NOT NULL)
WHERE delay IS NOT NULL
