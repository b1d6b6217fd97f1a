-- uses: leg_pairs
SELECT
    count(*) FILTER (leg = 'response') AS response_pairs,
    avg(elapsed_seconds) FILTER (leg = 'response') AS avg_response_seconds,
    avg(whole_seconds) FILTER (leg = 'response') AS avg_response_whole_seconds,
    count(*) FILTER (leg = 'trip') AS trip_pairs,
    avg(elapsed_seconds / 60) FILTER (leg = 'trip') AS avg_trip_minutes,
    count(*) FILTER (leg = 'payment') AS payment_pairs,
    avg(whole_seconds) FILTER (leg = 'payment') AS avg_payment_whole_seconds
FROM leg_pairs
