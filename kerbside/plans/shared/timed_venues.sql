SELECT
    type, name, venue_zone, venue_location, arrival_rides, departure_rides, estimated_attendees,
    venue_location.latitude::DOUBLE AS latitude, venue_location.longitude::DOUBLE AS longitude,
    event_start AS start_text,
    [event_start, event_end, arrivals_start, arrivals_end, departures_start, departures_end] AS time_texts,
    try_strptime(
        replace(regexp_extract(COLUMNS('_(start|end)$'), '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$'), 'T', ' '),
        '%Y-%m-%d %H:%M:%S'
    )
FROM venue_events
