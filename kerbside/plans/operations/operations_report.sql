-- uses: flat_events, ride_status_counts, hourly_requests
WITH observed AS (
    SELECT
        count(*) FILTER (event_type IN ('RIDE_STARTED', 'DRIVER_ARRIVED')) AS active_rides,
        count(*) FILTER (event_type = 'RIDE_REQUESTED') AS requested_rides,
        count(*) FILTER (event_type = 'RIDE_COMPLETED') AS completed_rides,
        count(*) FILTER (event_type = 'DRIVER_ASSIGNED') AS assignments,
        avg(user_to_driver_rating) FILTER (event_type = 'USER_RATED_DRIVER') AS rating,
        avg(actual_duration_minutes / estimated_duration_minutes)
            FILTER (event_type = 'RIDE_COMPLETED' AND estimated_duration_minutes > 0) AS overrun,
        (SELECT cancellation_rate FROM ride_status_counts) AS cancelled
    FROM flat_events
)
SELECT
    active_rides, requested_rides, completed_rides,
    coalesce(100 * assignments / nullif(requested_rides, 0), 0) AS acceptance_pct,
    100 * cancelled AS cancellation_pct,
    coalesce(40 * (rating - 1) / 4, 0) + 30 * least(greatest(coalesce(2 - overrun, 0), 0), 1)
        + 30 * greatest(1 - 2 * cancelled, 0) AS satisfaction_pct,
    (SELECT count(*) FROM hourly_requests WHERE request_rows > 0) AS hours_analysed,
    (SELECT avg(request_rows) FROM hourly_requests WHERE request_rows > 0) AS avg_hourly_requests,
    (SELECT max(request_rows) FROM hourly_requests) AS peak_hourly_requests
FROM observed
