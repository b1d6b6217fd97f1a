-- uses: flat_events, venue_directions
WITH labelled AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, hour) AS same_hour,
        count(*) OVER (PARTITION BY user_id, weekday) AS same_weekday,
        count(venue_type) OVER (PARTITION BY user_id, venue_type) AS same_venue
    FROM (SELECT *, hour("timestamp")::INTEGER AS hour, (isodow("timestamp") - 1)::INTEGER AS weekday FROM flat_events)
    LEFT JOIN venue_directions USING (event_id)
)
SELECT
    user_id, count(*) AS total_rides, avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km,
    avg(pickup_latitude) AS avg_pickup_latitude, avg(pickup_longitude) AS avg_pickup_longitude,
    avg(dropoff_latitude) AS avg_dropoff_latitude, avg(dropoff_longitude) AS avg_dropoff_longitude,
    first(hour ORDER BY same_hour DESC, hour) AS most_common_hour,
    first(weekday ORDER BY same_weekday DESC, weekday) AS most_common_day_of_week,
    avg(if(weekday >= 5, 1, 0)) AS weekend_ride_ratio,
    avg(if(event_direction = 'coming', 1, 0)) AS to_event_ratio,
    avg(if(event_direction = 'leaving', 1, 0)) AS from_event_ratio,
    coalesce(first(venue_type ORDER BY same_venue DESC, venue_type), 'no_event') AS most_common_event,
    var_samp(distance_km) AS distance_variance, var_samp(hour) AS hour_variance
FROM labelled
GROUP BY user_id
