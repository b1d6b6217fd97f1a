-- uses: flat_events, ride_states, timed_disruptions
SELECT
    type AS disruption_type, event_start AS starts_at, event_end AS ends_at,
    count(DISTINCT ride_id) AS requests, count(DISTINCT ride_id) FILTER (is_cancelled) AS cancelled,
    coalesce(cancelled / nullif(requests, 0), 0) AS cancellation_rate,
    if(event_start < event_end, requests / ((epoch(event_end) - epoch(event_start)) / 3600), NULL) AS requests_per_hour
FROM timed_disruptions
LEFT JOIN (FROM flat_events JOIN ride_states USING (ride_id) WHERE event_type = 'RIDE_REQUESTED')
    ON "timestamp" BETWEEN event_start AND event_end
WHERE event_start IS NOT NULL AND event_end IS NOT NULL
GROUP BY type, event_start, event_end
