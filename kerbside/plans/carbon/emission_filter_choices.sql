-- uses: emissions
SELECT * FROM (
    SELECT 'powertrain' AS "filter", powertrain AS choice FROM emissions
    UNION
    SELECT 'traffic_level', coalesce(traffic_level, 'Unknown') FROM emissions
    UNION
    SELECT 'first_day', min("timestamp")::DATE::VARCHAR FROM emissions
    UNION
    SELECT 'last_day', max("timestamp")::DATE::VARCHAR FROM emissions
)
WHERE choice IS NOT NULL
