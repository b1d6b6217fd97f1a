-- uses: first_events
SELECT
    ride_id, request.user_id, lag(ride_id) OVER same_user AS previous_ride_id,
    (epoch_us(request."timestamp") - epoch_us(lag(completion."timestamp") OVER same_user)) / 1e6 AS gap_seconds
FROM first_events AS request JOIN first_events AS completion USING (ride_id)
WHERE request.event_type = 'RIDE_REQUESTED' AND completion.event_type = 'RIDE_COMPLETED'
WINDOW same_user AS (PARTITION BY request.user_id ORDER BY request."timestamp", ride_id)
QUALIFY gap_seconds <= 180
