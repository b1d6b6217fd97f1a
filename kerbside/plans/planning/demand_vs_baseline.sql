-- uses: hourly_requests, timed_disruptions
WITH quarters AS (
    SELECT hour_start, instant, coalesce(product(demand_factor), 1) AS factor
    FROM (
        SELECT hour_start, unnest(range(hour_start, hour_start + INTERVAL 1 HOUR, INTERVAL 15 MINUTE)) AS instant
        FROM hourly_requests
    )
    LEFT JOIN timed_disruptions ON type = 'weather' AND instant BETWEEN event_start AND event_end
    GROUP BY hour_start, instant
), described AS (
    SELECT
        hour_start, rides AS requests, ceil(avg(rides) OVER ()) AS base, weather,
        CASE
            WHEN hour_start::DATE IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN isodow(hour_start) = 5 THEN 'friday'
            WHEN isodow(hour_start) > 5 THEN 'weekend'
            ELSE 'weekday'
        END AS day_type
    FROM hourly_requests JOIN (SELECT hour_start, avg(factor) AS weather FROM quarters GROUP BY ALL) USING (hour_start)
)
SELECT
    hour_start, day_type, requests,
    coalesce(by_hour.factor, 1) * coalesce(by_day.factor, 1) * coalesce(by_month.factor, 1) * weather AS multiplier,
    floor(base * multiplier)::BIGINT AS expected_requests, requests - expected_requests AS excess
FROM described
LEFT JOIN calendar_factors AS by_hour ON by_hour.curve = 'demand_' || day_type AND by_hour.slot = hour(hour_start)
LEFT JOIN calendar_factors AS by_day ON by_day.curve = 'demand_day' AND by_day.slot = isodow(hour_start) - 1
LEFT JOIN calendar_factors AS by_month ON by_month.curve = 'demand_month' AND by_month.slot = month(hour_start)
