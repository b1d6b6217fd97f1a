-- uses: ride_states
SELECT ride_id, is_requested AS is_pending, is_started AS is_active, last_event_at
FROM ride_states
WHERE (is_requested OR is_started) AND NOT has_ended
