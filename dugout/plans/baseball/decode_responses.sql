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
accepted AS (
    SELECT response_id, dataset, CAST(json_extract(body, '$."' || endpoint || '"') AS JSON[]) AS recs
    FROM classified WHERE reason IS NULL
),
elements AS (
    SELECT response_id, dataset, unnest(recs) AS rec, unnest(generate_series(0, len(recs) - 1)) AS record_index
    FROM accepted
)
-- One row per record of every accepted response, with its integer id.
SELECT response_id, dataset, CAST(record_index AS INTEGER) AS record_index,
    CASE
        WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.id') AS BIGINT)
        WHEN json_type(rec, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.id'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT)
    END AS record_id
FROM elements
