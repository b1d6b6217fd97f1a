-- uses: flat_events
SELECT
    (SELECT count(*) FROM users_static) AS total_users,
    (SELECT count(*) FROM drivers_static) AS total_drivers,
    (SELECT avg(rides_taken) FROM users_dynamic) AS avg_rides_taken,
    (SELECT avg(money_spent) FROM users_dynamic) AS avg_money_spent,
    (SELECT avg(avg_rating_given) FROM users_dynamic) AS avg_rating_given,
    (SELECT avg(cancellation_rate) FROM users_dynamic) AS avg_user_cancellation_rate,
    (SELECT avg(no_of_rides) FROM drivers_dynamic) AS avg_driver_rides,
    (SELECT avg(rating) FROM drivers_dynamic) AS avg_driver_rating,
    (SELECT avg(money_earned) FROM drivers_dynamic) AS avg_money_earned,
    (SELECT avg(cancellation_rate) FROM drivers_dynamic) AS avg_driver_cancellation_rate,
    count(*) AS total_events,
    (SELECT count(*) FROM venue_events) + (SELECT count(*) FROM disruptions) AS special_events,
    min("timestamp")::DATE AS start_date,
    max("timestamp")::DATE AS end_date,
    (end_date - start_date + 1)::INTEGER AS period_days,
    total_events / period_days AS events_per_day
FROM flat_events
