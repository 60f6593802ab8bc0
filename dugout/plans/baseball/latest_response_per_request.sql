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
-- Per request key: the accepted response fetched last (ties: highest id), attempts and accepted counts.
SELECT dataset, season, sport_id, page_offset,
    max(struct_pack(f := fetched_at, r := response_id)) FILTER (WHERE reason IS NULL).r AS response_id,
    max(struct_pack(f := fetched_at, r := response_id)) FILTER (WHERE reason IS NULL).f AS fetched_at,
    count(*) AS attempts,
    count(*) FILTER (WHERE reason IS NULL) AS accepted
FROM classified
GROUP BY dataset, season, sport_id, page_offset
HAVING count(*) FILTER (WHERE reason IS NULL) > 0
