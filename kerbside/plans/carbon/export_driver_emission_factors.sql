SELECT
    driver_id, vehicle, nullif(regexp_extract(vehicle, '\((\w+)\)$', 1), '') AS vehicle_emissions_type,
    CASE vehicle_emissions_type WHEN 'Electric' THEN 124 WHEN 'Hybrid' THEN 162 WHEN 'Gas' THEN 218 END
        AS emissions_value
FROM drivers_static
