-- uses: ride_states
SELECT
    ride_id,
    CASE
        WHEN is_completed THEN 'completed' WHEN is_cancelled THEN 'cancelled'
        WHEN is_started THEN 'active' WHEN is_requested THEN 'pending' ELSE 'unknown'
    END AS status,
    first_event_at, last_event_at
FROM ride_states
