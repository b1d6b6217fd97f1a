WITH records AS (
    SELECT 'users_static' AS entity, user_id AS record_id, * EXCLUDE (user_id)
    FROM users_static WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'users_dynamic' AS entity, user_id AS record_id, * EXCLUDE (user_id, platform, rides_per_month)
    FROM users_dynamic WHERE COLUMNS(* EXCLUDE (platform, rides_per_month)) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'drivers_static' AS entity, driver_id AS record_id, * EXCLUDE (driver_id, vehicle_type, vehicle_powertrain)
    FROM drivers_static WHERE COLUMNS(* EXCLUDE (vehicle_type, vehicle_powertrain)) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'drivers_dynamic' AS entity, driver_id AS record_id, * EXCLUDE (driver_id)
    FROM drivers_dynamic WHERE COLUMNS(*) IS NOT NULL
), fields AS (
    UNPIVOT (
        SELECT entity, record_id, to_json(COLUMNS(* EXCLUDE (entity, record_id)))
        FROM (SELECT * REPLACE (epoch_ms(last_updated) || '' AS last_updated) FROM records)
    )
    ON COLUMNS(* EXCLUDE (entity, record_id)) INTO NAME field_name VALUE content
)
SELECT
    entity, record_id, field_name,
    if(json_type(content) = 'VARCHAR', content ->> '$', NULL) AS text_value,
    if(json_type(content) = 'VARCHAR', NULL, TRY_CAST(content AS DOUBLE)) AS number_value
FROM fields
WHERE json_type(content) <> 'NULL'
