-- uses: topic_events
SELECT * EXCLUDE (enqueued_at) FROM topic_events
