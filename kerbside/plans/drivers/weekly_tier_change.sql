-- uses: flat_events
WITH ratings AS (
    SELECT date_trunc('week', "timestamp")::DATE AS week_start, driver_id, avg(user_to_driver_rating) AS rating
    FROM flat_events
    WHERE driver_id IS NOT NULL AND user_to_driver_rating IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT
        week_start,
        count(*) FILTER (rating >= 4.5) AS gold,
        count(*) FILTER (rating >= 4 AND rating < 4.5) AS silver,
        count(*) FILTER (rating < 4) AS bronze
    FROM ratings
    GROUP BY week_start
)
SELECT
    *,
    gold - lag(gold, 1, gold) OVER by_week AS gold_change,
    silver - lag(silver, 1, silver) OVER by_week AS silver_change,
    bronze - lag(bronze, 1, bronze) OVER by_week AS bronze_change,
    week_start = max(week_start) OVER () AS is_latest
FROM counts
WINDOW by_week AS (ORDER BY week_start)
