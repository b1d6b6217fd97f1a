-- uses: timed_venues
SELECT
    dimension, label, count(*) AS event_count, avg(estimated_attendees) AS avg_attendees,
    avg(epoch(event_end) - epoch(event_start)) AS avg_duration_seconds
FROM (SELECT *, unnest(['type', 'zone']) AS dimension, unnest([type, venue_zone]) AS label FROM timed_venues)
GROUP BY dimension, label
