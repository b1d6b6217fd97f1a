-- uses: flat_events, venue_relations
WITH labelled AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, hour) AS same_hour,
        count(*) OVER (PARTITION BY user_id, weekday) AS same_weekday,
        count(event_name) OVER (PARTITION BY user_id, event_name) AS same_venue
    FROM (
        SELECT *, hour("timestamp")::INTEGER AS hour, (dayofweek("timestamp") + 1)::INTEGER AS weekday FROM flat_events
    )
    LEFT JOIN venue_relations USING (event_id)
)
SELECT
    user_id, count(*) AS total_rides, avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km,
    first(hour ORDER BY same_hour DESC, hour) AS most_common_hour,
    first(weekday ORDER BY same_weekday DESC, weekday) AS most_common_day_of_week,
    avg(if(weekday IN (1, 7), 1, 0)) AS weekend_ride_ratio,
    avg(if(event_relation = 'to_event', 1, 0)) AS to_event_ratio,
    avg(if(event_relation = 'from_event', 1, 0)) AS from_event_ratio,
    coalesce(first(event_name ORDER BY same_venue DESC, event_name), 'no_event') AS most_common_event,
    age, gender, signup_date
FROM labelled LEFT JOIN users_static USING (user_id)
GROUP BY user_id, age, gender, signup_date
