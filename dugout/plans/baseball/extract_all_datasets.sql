-- A fresh run lands every raw table: one row per dataset with its landed row count.
SELECT 'sports' AS dataset, true AS written, (
    SELECT count(*) FROM (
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
    ) AS t
) AS row_count
UNION ALL
SELECT 'leagues' AS dataset, true AS written, (
    SELECT count(*) FROM (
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
    ) AS t
) AS row_count
UNION ALL
SELECT 'divisions' AS dataset, true AS written, (
    SELECT count(*) FROM (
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
        scoped AS (SELECT * FROM classified WHERE dataset = 'divisions' AND (sport_id IS NULL AND season BETWEEN 1963 AND 2026)),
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
            json_extract_string(rec, '$.season') AS "season",
            json_extract_string(rec, '$.nameShort') AS "nameShort",
            json_extract_string(rec, '$.link') AS "link",
            json_extract_string(rec, '$.abbreviation') AS "abbreviation",
            CASE WHEN json_type(rec, '$.league.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.league.id') AS BIGINT) WHEN json_type(rec, '$.league.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.league.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.league.id') AS BIGINT) END AS "league_id",
            json_extract_string(rec, '$.league.link') AS "league_link",
            CASE WHEN json_type(rec, '$.sport.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sport.id') AS BIGINT) WHEN json_type(rec, '$.sport.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sport.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sport.id') AS BIGINT) END AS "sport_id",
            json_extract_string(rec, '$.sport.link') AS "sport_link",
            CASE WHEN json_type(rec, '$.hasWildcard') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.hasWildcard') AS BOOLEAN) END AS "hasWildcard",
            CASE WHEN json_type(rec, '$.sortOrder') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.sortOrder') AS BIGINT) WHEN json_type(rec, '$.sortOrder') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.sortOrder'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.sortOrder') AS BIGINT) END AS "sortOrder",
            CASE WHEN json_type(rec, '$.numPlayoffTeams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.numPlayoffTeams') AS BIGINT) WHEN json_type(rec, '$.numPlayoffTeams') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.numPlayoffTeams'), '[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.numPlayoffTeams') AS BIGINT) END AS "numPlayoffTeams",
            CASE WHEN json_type(rec, '$.active') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.active') AS BOOLEAN) END AS "active"
            FROM records
        )
        -- Division records for the seasons 1963 to 2026, requests naming no sport.
        SELECT * FROM typed
    ) AS t
) AS row_count
UNION ALL
SELECT 'seasons' AS dataset, true AS written, (
    SELECT count(*) FROM (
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
    ) AS t
) AS row_count
UNION ALL
SELECT 'teams' AS dataset, true AS written, (
    SELECT count(*) FROM (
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
    ) AS t
) AS row_count
