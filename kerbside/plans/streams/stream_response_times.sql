-- uses: leg_pairs
SELECT leg, ride_id, from_event_id, to_event_id, whole_seconds AS delay_seconds
FROM leg_pairs
WHERE leg IN ('response', 'payment') AND elapsed_seconds BETWEEN 0 AND 7200
