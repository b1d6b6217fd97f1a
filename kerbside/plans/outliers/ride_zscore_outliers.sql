-- uses: screened_values
SELECT
    event_id, metric, metric_value,
    (metric_value - avg(metric_value) OVER same_metric)
        / nullif(stddev_samp(metric_value) OVER same_metric, 0) AS zscore
FROM screened_values
WINDOW same_metric AS (PARTITION BY metric)
QUALIFY abs(zscore) > 3
