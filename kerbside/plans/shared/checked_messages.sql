WITH texts AS (
    SELECT message_id, enqueued_at AT TIME ZONE 'UTC' AS enqueued_at, try(decode(value)) AS content FROM ride_messages
), objects AS (
    SELECT message_id, enqueued_at, if(try(json_type(content)) = 'OBJECT', content, NULL) AS body FROM texts
), expected_kinds (kinds, fields) AS (
    VALUES
        (['BIGINT', 'UBIGINT'], [
            'timestamp', 'ride_details.estimated_duration_minutes', 'ride_details.actual_duration_minutes',
            'traffic_conditions.estimated_delay_minutes'
        ]),
        (['BIGINT', 'UBIGINT', 'DOUBLE'], [
            'pickup_location.latitude', 'pickup_location.longitude', 'dropoff_location.latitude',
            'dropoff_location.longitude', 'ride_details.distance_km', 'ride_details.base_fare',
            'ride_details.surge_multiplier', 'ride_details.total_fare', 'ratings.user_to_driver_rating',
            'ratings.driver_to_user_rating', 'cancellation_info.cancellation_fee', 'driver_location.latitude',
            'driver_location.longitude', 'driver_location.heading', 'driver_location.speed_kmh'
        ]),
        (['OBJECT'], [
            'pickup_location', 'dropoff_location', 'ride_details', 'payment_info', 'ratings', 'cancellation_info',
            'traffic_conditions', 'driver_location'
        ])
)
SELECT
    message_id, enqueued_at, body,
    list_filter(
        ['event_id', 'ride_id', 'event_type', 'timestamp', 'user_id', 'app_version', 'platform', 'session_id'],
        lambda field: body IS NOT NULL AND coalesce(json_type(body, '$.' || field), 'NULL') = 'NULL'
    )[1] AS first_missing,
    EXISTS (
        FROM (SELECT kinds, unnest(fields) AS field FROM expected_kinds)
        WHERE NOT list_contains(kinds || ['NULL'], json_type(body, '$.' || field))
    ) AS has_wrong_type
FROM objects
