-- uses: emissions
SELECT
    ['0-10', '10-20', '20-30', '30-40', '40-50', '50-60', '60+'][least(estimated_delay_minutes // 10, 6) + 1]
        AS delay_category,
    coalesce(avg(grams) FILTER (traffic_level = 'LOW'), 0) AS low_grams,
    coalesce(avg(grams) FILTER (traffic_level = 'MEDIUM'), 0) AS medium_grams,
    coalesce(avg(grams) FILTER (traffic_level = 'HIGH'), 0) AS high_grams,
    coalesce(avg(grams) FILTER (traffic_level = 'SEVERE'), 0) AS severe_grams
FROM emissions
WHERE distance_km IS NOT NULL AND estimated_delay_minutes >= 0 AND traffic_level IN ('LOW', 'MEDIUM', 'HIGH', 'SEVERE')
GROUP BY delay_category
