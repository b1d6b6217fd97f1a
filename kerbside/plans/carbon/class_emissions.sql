-- uses: flat_events
SELECT
    event_id, flat_events.vehicle_type, vehicle_powertrain AS powertrain,
    CASE WHEN distance_km IS NULL OR flat_events.vehicle_type IS NULL OR vehicle_powertrain IS NULL THEN 0
    ELSE distance_km * (
        CASE
            WHEN flat_events.vehicle_type = 'Comfort' THEN [0.20, 0.15, 0.08]
            WHEN flat_events.vehicle_type = 'XL' THEN [0.30, 0.22, 0.12]
            WHEN flat_events.vehicle_type IN ('Luxury', 'Premium') THEN [0.35, 0.25, 0.15]
            ELSE [0.15, 0.10, 0.05]
        END
    )[CASE vehicle_powertrain WHEN 'hybrid' THEN 2 WHEN 'electric' THEN 3 ELSE 1 END]
    END AS emissions_kg
FROM flat_events LEFT JOIN drivers_static USING (driver_id)
