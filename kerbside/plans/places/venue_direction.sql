-- uses: venue_directions
SELECT event_id, event_direction, venue_type FROM ride_events LEFT JOIN venue_directions USING (event_id)
