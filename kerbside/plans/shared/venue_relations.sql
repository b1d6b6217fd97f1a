-- uses: venue_matches
SELECT event_id, if(at_dropoff, 'to_event', 'from_event') AS event_relation, name AS event_name
FROM venue_matches
WHERE is_located
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_start DESC NULLS LAST, name DESC, at_dropoff DESC) = 1
