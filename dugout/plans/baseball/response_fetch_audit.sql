WITH classified AS (
    SELECT *,
        CASE
            WHEN status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN json_extract(body, '$."' || endpoint || '"') IS NULL THEN 'missing_key'
            WHEN json_type(json_extract(body, '$."' || endpoint || '"')) <> 'ARRAY' THEN 'null_records'
        END AS reason
    FROM api_responses
)
-- Per dataset and season: requests, attempts, accepted requests, failed attempts, fetch window.
SELECT dataset, season,
    count(DISTINCT struct_pack(d := dataset, s := season, p := sport_id, o := page_offset)) AS requests,
    count(*) AS attempts,
    count(DISTINCT CASE WHEN reason IS NULL THEN struct_pack(d := dataset, s := season, p := sport_id, o := page_offset) END)
        AS accepted_requests,
    count(*) FILTER (WHERE reason IS NOT NULL) AS failed_attempts,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM classified
GROUP BY dataset, season
