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
scoped AS (SELECT * FROM classified WHERE dataset = 'seasons' AND (sport_id IS NULL)),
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
    json_extract_string(rec, '$.season') AS "season",
    CASE WHEN json_type(rec, '$.numGames') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numGames') AS BIGINT) WHEN json_type(rec, '$.numGames') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numGames'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numGames') AS BIGINT) END AS "numGames",
    CASE WHEN json_type(rec, '$.numTeams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numTeams') AS BIGINT) WHEN json_type(rec, '$.numTeams') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numTeams'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numTeams') AS BIGINT) END AS "numTeams",
    CASE WHEN json_type(rec, '$.numWildcardTeams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numWildcardTeams') AS BIGINT) WHEN json_type(rec, '$.numWildcardTeams') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numWildcardTeams'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numWildcardTeams') AS BIGINT) END AS "numWildcardTeams",
    CASE WHEN json_type(rec, '$.divisionsInUse') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.divisionsInUse') AS BOOLEAN) END AS "divisionsInUse",
    CASE WHEN json_type(rec, '$.hasSplitSeason') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.hasSplitSeason') AS BOOLEAN) END AS "hasSplitSeason",
    CASE WHEN json_type(rec, '$.sport.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sport.id') AS BIGINT) WHEN json_type(rec, '$.sport.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sport.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sport.id') AS BIGINT) END AS "sport_id",
    json_extract_string(rec, '$.seasonDateInfo.seasonId') AS "seasonDateInfo_seasonId",
    json_extract_string(rec, '$.seasonDateInfo.preSeasonStartDate') AS "seasonDateInfo_preSeasonStartDate",
    json_extract_string(rec, '$.seasonDateInfo.preSeasonEndDate') AS "seasonDateInfo_preSeasonEndDate",
    json_extract_string(rec, '$.seasonDateInfo.seasonStartDate') AS "seasonDateInfo_seasonStartDate",
    json_extract_string(rec, '$.seasonDateInfo.springStartDate') AS "seasonDateInfo_springStartDate",
    json_extract_string(rec, '$.seasonDateInfo.springEndDate') AS "seasonDateInfo_springEndDate",
    json_extract_string(rec, '$.seasonDateInfo.regularSeasonStartDate') AS "seasonDateInfo_regularSeasonStartDate",
    json_extract_string(rec, '$.seasonDateInfo.lastDate1stHalf') AS "seasonDateInfo_lastDate1stHalf",
    json_extract_string(rec, '$.seasonDateInfo.allStarDate') AS "seasonDateInfo_allStarDate",
    json_extract_string(rec, '$.seasonDateInfo.firstDate2ndHalf') AS "seasonDateInfo_firstDate2ndHalf",
    json_extract_string(rec, '$.seasonDateInfo.regularSeasonEndDate') AS "seasonDateInfo_regularSeasonEndDate",
    json_extract_string(rec, '$.seasonDateInfo.postSeasonStartDate') AS "seasonDateInfo_postSeasonStartDate",
    json_extract_string(rec, '$.seasonDateInfo.postSeasonEndDate') AS "seasonDateInfo_postSeasonEndDate",
    json_extract_string(rec, '$.seasonDateInfo.seasonEndDate') AS "seasonDateInfo_seasonEndDate",
    json_extract_string(rec, '$.seasonDateInfo.offseasonStartDate') AS "seasonDateInfo_offseasonStartDate",
    json_extract_string(rec, '$.seasonDateInfo.offSeasonEndDate') AS "seasonDateInfo_offSeasonEndDate",
    CASE WHEN json_type(rec, '$.seasonDateInfo.qualifierPlateAppearances') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(rec, '$.seasonDateInfo.qualifierPlateAppearances') AS DOUBLE) END AS "seasonDateInfo_qualifierPlateAppearances"
    FROM records
)
-- League-season records whose own season lies in 1894 to 2026, requests naming no sport.
SELECT * FROM typed
WHERE CASE WHEN regexp_full_match(season, '-?[0-9]+') THEN TRY_CAST(season AS BIGINT) END BETWEEN 1894 AND 2026
