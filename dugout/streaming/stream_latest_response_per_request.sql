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
-- Per request key with an accepted response: the one fetched last (ties: highest id).
SELECT dataset, season, sport_id, page_offset,
    max(struct_pack(f := fetched_at, r := response_id)).r AS response_id,
    max(struct_pack(f := fetched_at, r := response_id)).f AS fetched_at
FROM classified WHERE reason IS NULL
GROUP BY dataset, season, sport_id, page_offset
