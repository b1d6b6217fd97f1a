-- uses: leg_pairs
SELECT leg, ride_id, from_event_id, to_event_id, driver_id, elapsed_seconds FROM leg_pairs
