-- uses: unique_events
SELECT
    event_id, ride_id, total_fare AS charged_fare,
    (5 + 1.2 * distance_km)
        * CASE vehicle_type WHEN 'Comfort' THEN 1.5 WHEN 'Premium' THEN 2.2 WHEN 'XL' THEN 1.8 ELSE 1 END
        * surge_multiplier AS expected_fare,
    CASE
        WHEN charged_fare IS NULL OR expected_fare IS NULL THEN 'unchecked'
        WHEN charged_fare - expected_fare > 0.015 THEN 'overcharged'
        WHEN expected_fare - charged_fare > 0.015 THEN 'undercharged'
        ELSE 'ok'
    END AS verdict
FROM unique_events
WHERE event_type = 'RIDE_COMPLETED'
