WITH measures AS (
    SELECT population, unnest(listed) AS measure, generate_subscripts(listed, 1) AS place
    FROM (
        VALUES
            ('users', ['rides_taken', 'money_spent', 'avg_rating_given', 'cancellation_rate', 'rides_per_month']),
            ('drivers', ['rating', 'no_of_rides', 'cancellation_rate', 'money_earned', 'time_driven'])
    ) AS lists (population, listed)
), everyone AS (
    SELECT
        'users' AS population, age,
        [rides_taken, money_spent, avg_rating_given, cancellation_rate, rides_per_month] AS counters
    FROM users_static JOIN users_dynamic USING (user_id)
    UNION ALL
    SELECT 'drivers', age, [rating, no_of_rides, cancellation_rate, money_earned, time_driven]
    FROM drivers_static JOIN drivers_dynamic USING (driver_id)
)
SELECT
    measures.population, measure, count(age) AS pairs,
    if(count(DISTINCT age) > 1 AND count(DISTINCT counters[place]) > 1, corr(age, counters[place]), NULL) AS correlation
FROM measures
LEFT JOIN everyone ON everyone.population = measures.population AND age + counters[place] IS NOT NULL
GROUP BY measures.population, measure
