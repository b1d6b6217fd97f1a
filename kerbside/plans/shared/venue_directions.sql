-- uses: venue_matches
SELECT event_id, if(at_dropoff, 'coming', 'leaving') AS event_direction, type AS venue_type
FROM venue_matches
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_start NULLS FIRST, name, type, at_dropoff DESC) = 1
