-- uses: unique_events
WITH ride_ends AS (
    SELECT
        event_id, ride_id, unnest(['pickup', 'dropoff']) AS side,
        unnest([pickup_latitude, dropoff_latitude]) AS latitude,
        unnest([pickup_longitude, dropoff_longitude]) AS longitude
    FROM unique_events
    WHERE event_type = 'RIDE_REQUESTED'
), zoned AS (
    SELECT event_id, ride_id, side, coalesce(first(zone_key ORDER BY priority, zone_key), 'none') AS zone_key
    FROM ride_ends
    LEFT JOIN city_zones ON latitude + longitude IS NOT NULL AND radius >= 2 * 6371 * asin(least(sqrt(abs(
        sin(radians(latitude - center[1]) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(center[1])) * sin(radians(longitude - center[2]) / 2) ^ 2
    )), 1))
    GROUP BY event_id, ride_id, side
)
SELECT
    pickup.zone_key AS pickup_zone, dropoff.zone_key AS dropoff_zone, count(DISTINCT ride_id) AS rides,
    100 * rides / sum(rides) OVER (PARTITION BY pickup.zone_key) AS share_of_origin
FROM zoned AS pickup JOIN zoned AS dropoff USING (event_id, ride_id)
WHERE pickup.side = 'pickup' AND dropoff.side = 'dropoff'
GROUP BY pickup.zone_key, dropoff.zone_key
