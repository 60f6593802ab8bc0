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
),
firsts AS (
    SELECT min(response_id) AS response_id FROM classified WHERE reason IS NULL
    GROUP BY dataset, season, sport_id, page_offset
),
accepted AS (
    SELECT c.response_id, c.dataset, c.season, CAST(json_extract(c.body, '$."' || c.endpoint || '"') AS JSON[]) AS recs
    FROM classified c JOIN firsts f ON f.response_id = c.response_id
),
elements AS (
    SELECT response_id, dataset, season, unnest(recs) AS rec, unnest(generate_series(0, len(recs) - 1)) AS record_index
    FROM accepted
)
-- Records of the first accepted response per request key.
SELECT response_id, dataset, season, CAST(record_index AS INTEGER) AS record_index,
    CASE
        WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.id') AS BIGINT)
        WHEN json_type(rec, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.id'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT)
    END AS record_id
FROM elements
