SELECT
    type AS event_type, name AS event_name, venue_zone,
    venue_location.latitude::DOUBLE AS venue_latitude, venue_location.longitude::DOUBLE AS venue_longitude,
    venue_location.address AS venue_address, venue_location.city AS venue_city,
    event_start, event_end, arrivals_start, arrivals_end, departures_start, departures_end,
    arrival_rides, departure_rides, estimated_attendees
FROM venue_events
