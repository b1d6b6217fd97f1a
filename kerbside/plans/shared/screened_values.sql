-- uses: flat_events
-- Each row of the log once per screened field, with the field's fences.
WITH metric_values AS (
    SELECT
        event_id,
        unnest(['distance_km', 'actual_duration_minutes', 'total_fare']) AS metric,
        unnest([distance_km, actual_duration_minutes, total_fare]) AS metric_value
    FROM flat_events
), quartiles AS (
    SELECT metric, quantile_cont(metric_value, 0.25) AS q1, quantile_cont(metric_value, 0.75) AS q3
    FROM metric_values
    GROUP BY metric
)
SELECT
    event_id, metric, metric_value,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound,
    coalesce(metric_value NOT BETWEEN lower_bound AND upper_bound, false) AS is_outside
FROM metric_values JOIN quartiles USING (metric)
