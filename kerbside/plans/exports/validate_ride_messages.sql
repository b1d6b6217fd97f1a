-- uses: checked_messages
SELECT
    message_id,
    CASE
        WHEN body IS NULL THEN 'not_json'
        WHEN first_missing IS NOT NULL THEN 'missing_field'
        WHEN has_wrong_type THEN 'wrong_type'
        WHEN (body ->> '$.event_type') NOT IN (
            'RIDE_REQUESTED', 'DRIVER_ASSIGNED', 'DRIVER_ARRIVED', 'RIDE_STARTED', 'RIDE_COMPLETED',
            'PAYMENT_COMPLETED', 'USER_RATED_DRIVER', 'DRIVER_RATED_USER', 'RIDE_CANCELED_BY_USER',
            'RIDE_CANCELED_BY_DRIVER'
        ) THEN 'unknown_event_type'
        ELSE 'ok'
    END AS verdict,
    first_missing
FROM checked_messages
