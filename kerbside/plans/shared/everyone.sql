SELECT 'users' AS population, user_id AS id, gender, age FROM users_static SEMI JOIN users_dynamic USING (user_id)
UNION ALL
SELECT 'drivers', driver_id, gender, age FROM drivers_static SEMI JOIN drivers_dynamic USING (driver_id)
