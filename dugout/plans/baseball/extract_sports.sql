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
scoped AS (SELECT * FROM classified WHERE dataset = 'sports' AND (sport_id IS NULL OR sport_id IN (15, 5442))),
firsts AS (
    SELECT min(struct_pack(f := fetched_at, r := response_id)).r AS response_id
    FROM scoped WHERE reason IS NULL
    GROUP BY dataset, season, sport_id, page_offset
),
records AS (
    SELECT unnest(CAST(json_extract(s.body, '$."' || s.endpoint || '"') AS JSON[])) AS rec
    FROM scoped s JOIN firsts f ON f.response_id = s.response_id
),
typed AS (
    SELECT
    CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.id') AS BIGINT) WHEN json_type(rec, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS "id",
    json_extract_string(rec, '$.code') AS "code",
    json_extract_string(rec, '$.link') AS "link",
    json_extract_string(rec, '$.name') AS "name",
    json_extract_string(rec, '$.abbreviation') AS "abbreviation",
    CASE WHEN json_type(rec, '$.sortOrder') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sortOrder') AS BIGINT) WHEN json_type(rec, '$.sortOrder') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sortOrder'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sortOrder') AS BIGINT) END AS "sortOrder",
    CASE WHEN json_type(rec, '$.activeStatus') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.activeStatus') AS BOOLEAN) END AS "activeStatus"
    FROM records
)
-- Records of the general sports listing and the responses for sports 15 and 5442.
SELECT * FROM typed
