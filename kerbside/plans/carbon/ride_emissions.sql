-- uses: emissions
SELECT event_id, ride_id, driver_id, distance_km, powertrain, grams_per_km, total_emissions FROM emissions
