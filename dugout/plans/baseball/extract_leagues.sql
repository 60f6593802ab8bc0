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
scoped AS (SELECT * FROM classified WHERE dataset = 'leagues' AND (TRUE)),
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
    json_extract_string(rec, '$.name') AS "name",
    json_extract_string(rec, '$.link') AS "link",
    json_extract_string(rec, '$.abbreviation') AS "abbreviation",
    json_extract_string(rec, '$.nameShort') AS "nameShort",
    json_extract_string(rec, '$.seasonState') AS "seasonState",
    CASE WHEN json_type(rec, '$.hasWildCard') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.hasWildCard') AS BOOLEAN) END AS "hasWildCard",
    CASE WHEN json_type(rec, '$.hasSplitSeason') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.hasSplitSeason') AS BOOLEAN) END AS "hasSplitSeason",
    CASE WHEN json_type(rec, '$.numGames') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numGames') AS BIGINT) WHEN json_type(rec, '$.numGames') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numGames'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numGames') AS BIGINT) END AS "numGames",
    CASE WHEN json_type(rec, '$.hasPlayoffPoints') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.hasPlayoffPoints') AS BOOLEAN) END AS "hasPlayoffPoints",
    CASE WHEN json_type(rec, '$.numTeams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numTeams') AS BIGINT) WHEN json_type(rec, '$.numTeams') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numTeams'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numTeams') AS BIGINT) END AS "numTeams",
    CASE WHEN json_type(rec, '$.numWildcardTeams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numWildcardTeams') AS BIGINT) WHEN json_type(rec, '$.numWildcardTeams') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numWildcardTeams'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numWildcardTeams') AS BIGINT) END AS "numWildcardTeams",
    json_extract_string(rec, '$.season') AS "season",
    json_extract_string(rec, '$.orgCode') AS "orgCode",
    CASE WHEN json_type(rec, '$.conferencesInUse') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.conferencesInUse') AS BOOLEAN) END AS "conferencesInUse",
    CASE WHEN json_type(rec, '$.divisionsInUse') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.divisionsInUse') AS BOOLEAN) END AS "divisionsInUse",
    CASE WHEN json_type(rec, '$.sport.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sport.id') AS BIGINT) WHEN json_type(rec, '$.sport.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sport.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sport.id') AS BIGINT) END AS "sport_id",
    json_extract_string(rec, '$.sport.link') AS "sport_link",
    CASE WHEN json_type(rec, '$.sortOrder') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sortOrder') AS BIGINT) WHEN json_type(rec, '$.sortOrder') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sortOrder'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sortOrder') AS BIGINT) END AS "sortOrder",
    CASE WHEN json_type(rec, '$.active') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.active') AS BOOLEAN) END AS "active"
    FROM records
)
-- Records of every accepted league listing page.
SELECT * FROM typed
