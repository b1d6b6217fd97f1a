-- uses: flat_events, user_rule_segments
WITH measured AS (
    SELECT
        user_id, segment, unnest(['distance', 'duration', 'fare']) AS measure,
        unnest([avg(distance_km), avg(actual_duration_minutes), avg(total_fare)]) AS mean
    FROM user_rule_segments LEFT JOIN flat_events USING (user_id)
    GROUP BY user_id, segment
), gaps AS (
    SELECT
        segment, measure, count(*) AS user_count,
        if(overall = 0, 0 * avg(mean), 100 * (avg(mean) / overall - 1)) AS pct
    FROM (SELECT *, avg(mean) OVER (PARTITION BY measure) AS overall FROM measured)
    GROUP BY segment, measure, overall
)
SELECT
    segment, user_count,
    min(pct) FILTER (measure = 'distance') AS distance_pct,
    min(pct) FILTER (measure = 'duration') AS duration_pct,
    min(pct) FILTER (measure = 'fare') AS fare_pct,
    coalesce(avg(pct), 0) AS overall_pct
FROM gaps
GROUP BY segment, user_count
