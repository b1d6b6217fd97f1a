-- uses: screened_values
WITH flags AS (
    SELECT
        event_id,
        bool_or(is_outside AND metric = 'distance_km') AS distance_outlier,
        bool_or(is_outside AND metric = 'actual_duration_minutes') AS duration_outlier,
        bool_or(is_outside AND metric = 'total_fare') AS fare_outlier,
        bool_or(is_outside) AS is_outlier
    FROM screened_values
    GROUP BY event_id
)
SELECT flags.* FROM ride_events JOIN flags USING (event_id)
