-- uses: unique_events
WITH hourly AS (
    SELECT
        date_trunc('hour', "timestamp") AS hour_start,
        count(DISTINCT ride_id) FILTER (event_type = 'RIDE_REQUESTED') AS requests,
        count(DISTINCT driver_id) FILTER (event_type = 'DRIVER_ASSIGNED') AS busy_drivers,
        avg(surge_multiplier) FILTER (event_type = 'RIDE_REQUESTED') AS actual_surge
    FROM unique_events
    GROUP BY ALL
    HAVING requests > 0
), sized AS (
    SELECT
        *, ceil(avg(requests) OVER ()) AS base,
        greatest((SELECT count(*) FROM drivers_static) - busy_drivers, 0) AS free_drivers
    FROM hourly
)
SELECT
    hour_start, requests, free_drivers,
    if(
        free_drivers = 0, 3,
        round_even(least(greatest((10 * requests * free_drivers + 5 * base) / (base * free_drivers), 10), 30), 0) / 10
    ) AS expected_surge,
    actual_surge
FROM sized
