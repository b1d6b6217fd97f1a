WITH fleet AS (
    SELECT driver_id, rating, money_earned, vehicle_type, vehicle_powertrain
    FROM drivers_static JOIN drivers_dynamic USING (driver_id)
), labelled AS (
    FROM fleet WHERE vehicle_type IS NOT NULL AND vehicle_powertrain IS NOT NULL
), cells AS (
    SELECT DISTINCT vehicle_type, unnest((SELECT list(DISTINCT vehicle_powertrain) FROM labelled)) AS vehicle_powertrain
    FROM labelled
), members AS (
    SELECT 'type' AS grain, * REPLACE ('All' AS vehicle_powertrain) FROM fleet WHERE vehicle_type IS NOT NULL
    UNION ALL BY NAME
    SELECT 'powertrain' AS grain, * REPLACE ('All' AS vehicle_type) FROM fleet WHERE vehicle_powertrain IS NOT NULL
    UNION ALL BY NAME
    SELECT 'cell' AS grain, * FROM cells LEFT JOIN labelled USING (vehicle_type, vehicle_powertrain)
)
SELECT
    grain, vehicle_type, vehicle_powertrain, count(driver_id) AS drivers,
    100 * count(driver_id) / sum(count(driver_id)) OVER (PARTITION BY grain, if(grain = 'cell', vehicle_type, ''))
        AS share_pct,
    avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating,
    avg(money_earned) AS avg_money_earned, stddev_samp(money_earned) AS sd_money_earned
FROM members
GROUP BY grain, vehicle_type, vehicle_powertrain
