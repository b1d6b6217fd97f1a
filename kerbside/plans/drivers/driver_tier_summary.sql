-- uses: driver_scorecard
SELECT
    tier, count(driver_id) AS drivers, avg(avg_response_seconds) AS avg_response_seconds,
    avg(completed_rides) AS avg_completed_rides, avg(avg_trip_minutes) AS avg_trip_minutes
FROM (VALUES ('Gold'), ('Silver'), ('Bronze')) AS tiers (tier) LEFT JOIN driver_scorecard USING (tier)
GROUP BY tier
