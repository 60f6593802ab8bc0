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
scoped AS (SELECT * FROM classified WHERE dataset = 'teams' AND (sport_id IS NULL AND season BETWEEN 1871 AND 2026)),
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
    CASE WHEN json_type(rec, '$.season') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.season') AS BIGINT) WHEN json_type(rec, '$.season') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.season'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.season') AS BIGINT) END AS "season",
    json_extract_string(rec, '$.teamCode') AS "teamCode",
    json_extract_string(rec, '$.abbreviation') AS "abbreviation",
    json_extract_string(rec, '$.teamName') AS "teamName",
    json_extract_string(rec, '$.locationName') AS "locationName",
    json_extract_string(rec, '$.firstYearOfPlay') AS "firstYearOfPlay",
    CASE WHEN json_type(rec, '$.active') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.active') AS BOOLEAN) END AS "active",
    json_extract_string(rec, '$.allStarStatus') AS "allStarStatus",
    json_extract_string(rec, '$.parentOrgName') AS "parentOrgName",
    CASE WHEN json_type(rec, '$.parentOrgId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.parentOrgId') AS BIGINT) WHEN json_type(rec, '$.parentOrgId') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.parentOrgId'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.parentOrgId') AS BIGINT) END AS "parentOrgId",
    CASE WHEN json_type(rec, '$.venue.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.venue.id') AS BIGINT) WHEN json_type(rec, '$.venue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.venue.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.venue.id') AS BIGINT) END AS "venue_id",
    json_extract_string(rec, '$.venue.name') AS "venue_name",
    json_extract_string(rec, '$.venue.link') AS "venue_link",
    CASE WHEN json_type(rec, '$.league.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.league.id') AS BIGINT) WHEN json_type(rec, '$.league.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.league.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.league.id') AS BIGINT) END AS "league_id",
    json_extract_string(rec, '$.league.name') AS "league_name",
    json_extract_string(rec, '$.league.link') AS "league_link",
    CASE WHEN json_type(rec, '$.division.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.division.id') AS BIGINT) WHEN json_type(rec, '$.division.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.division.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.division.id') AS BIGINT) END AS "division_id",
    json_extract_string(rec, '$.division.name') AS "division_name",
    json_extract_string(rec, '$.division.link') AS "division_link",
    CASE WHEN json_type(rec, '$.sport.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sport.id') AS BIGINT) WHEN json_type(rec, '$.sport.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sport.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sport.id') AS BIGINT) END AS "sport_id",
    json_extract_string(rec, '$.sport.link') AS "sport_link",
    json_extract_string(rec, '$.sport.name') AS "sport_name",
    CASE WHEN json_type(rec, '$.springLeague.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.springLeague.id') AS BIGINT) WHEN json_type(rec, '$.springLeague.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.springLeague.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.springLeague.id') AS BIGINT) END AS "springLeague_id",
    json_extract_string(rec, '$.springLeague.name') AS "springLeague_name",
    json_extract_string(rec, '$.springLeague.link') AS "springLeague_link",
    json_extract_string(rec, '$.springLeague.abbreviation') AS "springLeague_abbreviation",
    CASE WHEN json_type(rec, '$.springVenue.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.springVenue.id') AS BIGINT) WHEN json_type(rec, '$.springVenue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.springVenue.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.springVenue.id') AS BIGINT) END AS "springVenue_id",
    json_extract_string(rec, '$.springVenue.link') AS "springVenue_link"
    FROM records
)
-- Team records for the seasons 1871 to 2026, requests naming no sport.
SELECT * FROM typed
