SELECT
    event_id, ride_id, event_type, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", user_id, driver_id,
    pickup_location.latitude AS pickup_latitude, pickup_location.longitude AS pickup_longitude,
    pickup_location.address AS pickup_address, pickup_location.city AS pickup_city,
    dropoff_location.latitude AS dropoff_latitude, dropoff_location.longitude AS dropoff_longitude,
    dropoff_location.address AS dropoff_address, dropoff_location.city AS dropoff_city,
    ride_details.distance_km::DOUBLE AS distance_km,
    ride_details.estimated_duration_minutes, ride_details.actual_duration_minutes, ride_details.vehicle_type,
    ride_details.base_fare::DOUBLE AS base_fare, ride_details.surge_multiplier::DOUBLE AS surge_multiplier,
    ride_details.total_fare::DOUBLE AS total_fare,
    payment_info.payment_method, payment_info.payment_status, payment_info.payment_id,
    ratings.user_to_driver_rating::DOUBLE AS user_to_driver_rating,
    ratings.driver_to_user_rating::DOUBLE AS driver_to_user_rating,
    ratings.user_comment, ratings.driver_comment,
    cancellation_info.canceled_by, cancellation_info.cancellation_reason,
    cancellation_info.cancellation_fee::DOUBLE AS cancellation_fee,
    traffic_conditions.traffic_level, traffic_conditions.estimated_delay_minutes,
    driver_location.latitude AS driver_latitude, driver_location.longitude AS driver_longitude,
    driver_location.heading::DOUBLE AS driver_heading, driver_location.speed_kmh::DOUBLE AS driver_speed_kmh,
    app_version, platform, session_id
FROM ride_events
