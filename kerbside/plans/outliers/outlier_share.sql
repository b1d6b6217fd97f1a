-- uses: screened_values
WITH shares AS (
    SELECT
        metric, min(lower_bound) AS lower_bound, min(upper_bound) AS upper_bound,
        count(*) FILTER (is_outside) AS outliers, 100 * outliers / count(*) AS outlier_pct
    FROM unnest(['distance_km', 'actual_duration_minutes', 'total_fare']) AS metrics (metric)
    LEFT JOIN screened_values USING (metric)
    GROUP BY metric
)
SELECT *, coalesce(avg(nullif(outlier_pct, 0)) OVER (), 0) AS overall_pct FROM shares
