-- uses: first_events
WITH requested AS (
    SELECT
        *,
        ride_id IN (SELECT ride_id FROM ride_events WHERE event_type = 'RIDE_CANCELED_BY_USER') AS is_cancelled,
        "timestamp" > lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") + INTERVAL 180 SECOND AS opens
    FROM first_events
    WHERE event_type = 'RIDE_REQUESTED'
)
SELECT
    user_id, min("timestamp") AS burst_start, max("timestamp") AS burst_end,
    count(*) AS requests, count(*) FILTER (is_cancelled) AS cancelled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS burst FROM requested)
GROUP BY user_id, burst
HAVING requests >= 3 AND requests - cancelled <= 1
    AND max(pickup_latitude) - min(pickup_latitude) <= 0.004 AND max(pickup_longitude) - min(pickup_longitude) <= 0.004
