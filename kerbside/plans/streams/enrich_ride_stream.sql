-- uses: flat_events, venue_relations
SELECT
    event_id,
    month("timestamp")::INTEGER AS month, day("timestamp")::INTEGER AS day, hour("timestamp")::INTEGER AS hour,
    (dayofweek("timestamp") + 1)::INTEGER AS day_of_week, dayofyear("timestamp")::INTEGER AS day_of_year,
    (isodow("timestamp") > 5)::INTEGER AS is_weekend,
    coalesce(event_relation, 'none') AS event_relation, coalesce(event_name, 'none') AS event_name
FROM flat_events LEFT JOIN venue_relations USING (event_id)
