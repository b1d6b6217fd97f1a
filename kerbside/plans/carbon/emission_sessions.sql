-- uses: emissions
WITH marked AS (
    SELECT *, "timestamp" > lag("timestamp") OVER (ORDER BY "timestamp") + INTERVAL 5 MINUTE AS opens FROM emissions
), sessions AS (
    SELECT
        session_number AS session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
        count(DISTINCT ride_id) AS rides, sum(grams) AS total_grams
    FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY "timestamp") AS session_number FROM marked)
    GROUP BY session_number
)
-- Interpolating between two equal values may come out a hair above them.
SELECT *, total_grams >= quantile_cont(total_grams, 0.95) OVER () - 1e-9 AS is_spike FROM sessions
