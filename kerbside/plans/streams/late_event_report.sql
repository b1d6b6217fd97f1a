-- uses: topic_events
WITH lags AS (
    SELECT
        enqueued_at,
        greatest((max(epoch_us("timestamp")) OVER earlier_batches - epoch_us("timestamp")) / 1e6, 0) AS lag_seconds
    FROM topic_events
    WINDOW earlier_batches AS (
        ORDER BY time_bucket(INTERVAL 10 SECOND, enqueued_at) RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
)
SELECT
    date_trunc('hour', enqueued_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (lag_seconds > 20) AS late_messages, max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
