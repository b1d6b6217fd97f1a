-- uses: screened_values
SELECT
    user_id, count(event_id) AS event_rows,
    count(*) FILTER (event_id IN (SELECT event_id FROM screened_values WHERE is_outside)) AS outlier_ride_count,
    avg(if(event_id IN (SELECT event_id FROM screened_values WHERE is_outside), 100, 0)) AS outlier_percentage
FROM ride_events FULL JOIN users_static USING (user_id)
GROUP BY user_id
