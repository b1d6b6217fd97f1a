-- uses: flat_events
WITH slots AS (
    SELECT
        dimension, slot::INTEGER AS slot, day_name,
        count(*) FILTER (event_type = 'RIDE_REQUESTED') AS requests, count(*) AS all_events
    FROM (
        SELECT 'hour' AS dimension, hour("timestamp") AS slot, NULL AS day_name, event_type FROM flat_events
        UNION ALL
        SELECT 'weekday', isodow("timestamp") - 1, dayname("timestamp"), event_type FROM flat_events
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (place), if(place <= 3 AND requests > 0, place, NULL)::INTEGER AS peak_rank
FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY requests DESC, slot) AS place FROM slots)
