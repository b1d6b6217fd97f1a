SELECT
    message_id, topic_partition, enqueued_at AT TIME ZONE 'UTC' AS enqueued_at,
    octet_length(value)::INTEGER AS value_bytes, sha256(value) AS value_sha256
FROM ride_messages
