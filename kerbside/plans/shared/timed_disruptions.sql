SELECT
    type, severity, weather_type, demand_factor,
    try_strptime(
        replace(regexp_extract(COLUMNS('_(start|end)$'), '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$'), 'T', ' '),
        '%Y-%m-%d %H:%M:%S'
    )
FROM disruptions
