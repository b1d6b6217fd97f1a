-- uses: flat_events
SELECT
    flat_events.*,
    coalesce(nullif(regexp_extract(vehicle, '\((\w+)\)$', 1), ''), 'Unknown') AS powertrain,
    CASE powertrain WHEN 'Electric' THEN 124 WHEN 'Hybrid' THEN 162 WHEN 'Gas' THEN 218 ELSE 180 END AS grams_per_km,
    distance_km * grams_per_km AS total_emissions,
    coalesce(total_emissions, 0) AS grams
FROM flat_events LEFT JOIN drivers_static USING (driver_id)
WHERE event_type = 'RIDE_COMPLETED'
