-- uses: emissions
SELECT hour("timestamp")::INTEGER AS hour, count(*) AS completions, avg(total_emissions) AS avg_grams
FROM emissions
GROUP BY ALL
