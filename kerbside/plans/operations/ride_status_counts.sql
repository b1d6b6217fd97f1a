-- uses: ride_states
SELECT
    count(*) FILTER (is_requested) AS requested,
    count(*) FILTER (is_requested AND NOT has_ended) AS pending,
    count(*) FILTER (is_started AND NOT has_ended) AS active,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_cancelled) AS cancelled,
    avg(is_accepted::INTEGER) FILTER (is_requested) AS acceptance_rate,
    coalesce(avg(is_cancelled::INTEGER) FILTER (is_requested), 0) AS cancellation_rate
FROM ride_states
