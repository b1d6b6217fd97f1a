-- uses: unique_events, topic_events
SELECT *, 'log' AS origin FROM unique_events
UNION ALL
SELECT * EXCLUDE (enqueued_at, message_id), 'topic'
FROM topic_events ANTI JOIN ride_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
