-- uses: unique_events
SELECT event_id, ride_id, user_id, driver_id, surge_multiplier, total_fare
FROM unique_events
WHERE event_type = 'RIDE_COMPLETED' AND round(surge_multiplier, 2) >= 1.8
    AND abs(dropoff_latitude - pickup_latitude) <= 0.001 AND abs(dropoff_longitude - pickup_longitude) <= 0.001
