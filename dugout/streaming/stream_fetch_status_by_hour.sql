-- Responses per fetch hour and status, late arrivals included.
SELECT date_trunc('hour', fetched_at) AS window_start, status, count(*) AS responses
FROM api_responses GROUP BY 1, 2
