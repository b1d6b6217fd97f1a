-- uses: emissions
SELECT ride_id, "timestamp", total_emissions, powertrain AS vehicle_emissions_type, traffic_level
FROM emissions
WHERE "timestamp"::DATE BETWEEN DATE '2025-03-08' AND DATE '2025-04-10'
    AND powertrain = 'Gas' AND traffic_level = 'MEDIUM'
    AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND NOT (pickup_latitude BETWEEN 40.40 AND 40.43 AND pickup_longitude BETWEEN -3.71 AND -3.68)
    AND NOT (pickup_latitude BETWEEN 40.46 AND 40.50 AND pickup_longitude BETWEEN -3.57 AND -3.54)
    AND NOT (pickup_latitude BETWEEN 40.42 AND 40.45 AND pickup_longitude BETWEEN -3.69 AND -3.67)
