-- uses: flat_events
WITH angles AS (
    SELECT
        event_id, radians(pickup_latitude) AS origin, radians(dropoff_latitude) AS target,
        radians(driver_latitude) AS vehicle, radians(dropoff_longitude - pickup_longitude) AS turn,
        radians(pickup_longitude - driver_longitude) AS approach_turn,
        sin((target - origin) / 2) ^ 2 + cos(origin) * cos(target) * sin(turn / 2) ^ 2 AS trip,
        sin((origin - vehicle) / 2) ^ 2 + cos(vehicle) * cos(origin) * sin(approach_turn / 2) ^ 2 AS approach
    FROM flat_events
)
SELECT
    event_id,
    2 * 6371 * atan2(sqrt(abs(trip)), sqrt(abs(1 - trip))) AS trip_km,
    2 * 6371 * atan2(sqrt(abs(approach)), sqrt(abs(1 - approach))) AS approach_km,
    (degrees(atan2(sin(turn) * cos(target), cos(origin) * sin(target) - sin(origin) * cos(target) * cos(turn))) + 360)
        % 360 AS bearing
FROM angles
