SELECT
    driver_id, rating, no_of_rides, cancellation_rate,
    CASE
        WHEN rating >= 4.5 AND no_of_rides >= 1000 AND cancellation_rate <= 0.05 THEN 'Gold'
        WHEN rating >= 4.0 AND no_of_rides >= 500 AND cancellation_rate <= 0.1 THEN 'Silver'
        ELSE 'Bronze'
    END AS category
FROM drivers_dynamic
