-- uses: checked_messages
-- The flat events in the well-formed messages.
SELECT
    enqueued_at, message_id,
    body ->> '$.event_id' AS event_id,
    body ->> '$.ride_id' AS ride_id,
    body ->> '$.event_type' AS event_type,
    epoch_ms(TRY_CAST(body ->> '$.timestamp' AS BIGINT)) AS "timestamp",
    body ->> '$.user_id' AS user_id,
    body ->> '$.driver_id' AS driver_id,
    TRY_CAST(body ->> '$.pickup_location.latitude' AS DOUBLE) AS pickup_latitude,
    TRY_CAST(body ->> '$.pickup_location.longitude' AS DOUBLE) AS pickup_longitude,
    body ->> '$.pickup_location.address' AS pickup_address,
    body ->> '$.pickup_location.city' AS pickup_city,
    TRY_CAST(body ->> '$.dropoff_location.latitude' AS DOUBLE) AS dropoff_latitude,
    TRY_CAST(body ->> '$.dropoff_location.longitude' AS DOUBLE) AS dropoff_longitude,
    body ->> '$.dropoff_location.address' AS dropoff_address,
    body ->> '$.dropoff_location.city' AS dropoff_city,
    TRY_CAST(body ->> '$.ride_details.distance_km' AS FLOAT)::DOUBLE AS distance_km,
    TRY_CAST(body ->> '$.ride_details.estimated_duration_minutes' AS INTEGER) AS estimated_duration_minutes,
    TRY_CAST(body ->> '$.ride_details.actual_duration_minutes' AS INTEGER) AS actual_duration_minutes,
    body ->> '$.ride_details.vehicle_type' AS vehicle_type,
    TRY_CAST(body ->> '$.ride_details.base_fare' AS FLOAT)::DOUBLE AS base_fare,
    TRY_CAST(body ->> '$.ride_details.surge_multiplier' AS FLOAT)::DOUBLE AS surge_multiplier,
    TRY_CAST(body ->> '$.ride_details.total_fare' AS FLOAT)::DOUBLE AS total_fare,
    body ->> '$.payment_info.payment_method' AS payment_method,
    body ->> '$.payment_info.payment_status' AS payment_status,
    body ->> '$.payment_info.payment_id' AS payment_id,
    TRY_CAST(body ->> '$.ratings.user_to_driver_rating' AS FLOAT)::DOUBLE AS user_to_driver_rating,
    TRY_CAST(body ->> '$.ratings.driver_to_user_rating' AS FLOAT)::DOUBLE AS driver_to_user_rating,
    body ->> '$.ratings.user_comment' AS user_comment,
    body ->> '$.ratings.driver_comment' AS driver_comment,
    body ->> '$.cancellation_info.canceled_by' AS canceled_by,
    body ->> '$.cancellation_info.cancellation_reason' AS cancellation_reason,
    TRY_CAST(body ->> '$.cancellation_info.cancellation_fee' AS FLOAT)::DOUBLE AS cancellation_fee,
    body ->> '$.traffic_conditions.traffic_level' AS traffic_level,
    TRY_CAST(body ->> '$.traffic_conditions.estimated_delay_minutes' AS INTEGER) AS estimated_delay_minutes,
    TRY_CAST(body ->> '$.driver_location.latitude' AS DOUBLE) AS driver_latitude,
    TRY_CAST(body ->> '$.driver_location.longitude' AS DOUBLE) AS driver_longitude,
    TRY_CAST(body ->> '$.driver_location.heading' AS FLOAT)::DOUBLE AS driver_heading,
    TRY_CAST(body ->> '$.driver_location.speed_kmh' AS FLOAT)::DOUBLE AS driver_speed_kmh,
    body ->> '$.app_version' AS app_version,
    body ->> '$.platform' AS platform,
    body ->> '$.session_id' AS session_id
FROM checked_messages
WHERE body IS NOT NULL AND first_missing IS NULL AND NOT has_wrong_type
