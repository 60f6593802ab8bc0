WITH parsed AS (
    SELECT row_number() OVER () AS rn, id AS league_id,
        CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season,
        sport_id,
        CASE WHEN regexp_full_match(seasonDateInfo_preSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonStartDate, '%Y-%m-%d') AS DATE) END AS pre_start,
        CASE WHEN regexp_full_match(seasonDateInfo_preSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonEndDate, '%Y-%m-%d') AS DATE) END AS pre_end,
        CASE WHEN regexp_full_match(seasonDateInfo_springStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springStartDate, '%Y-%m-%d') AS DATE) END AS spring_start,
        CASE WHEN regexp_full_match(seasonDateInfo_springEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springEndDate, '%Y-%m-%d') AS DATE) END AS spring_end,
        CASE WHEN regexp_full_match(seasonDateInfo_seasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonStartDate, '%Y-%m-%d') AS DATE) END AS season_start,
        CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonStartDate, '%Y-%m-%d') AS DATE) END AS regular_start,
        CASE WHEN regexp_full_match(seasonDateInfo_lastDate1stHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_lastDate1stHalf, '%Y-%m-%d') AS DATE) END AS first_half_end,
        CASE WHEN regexp_full_match(seasonDateInfo_allStarDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_allStarDate, '%Y-%m-%d') AS DATE) END AS all_star_game,
        CASE WHEN regexp_full_match(seasonDateInfo_firstDate2ndHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_firstDate2ndHalf, '%Y-%m-%d') AS DATE) END AS second_half_start,
        CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonEndDate, '%Y-%m-%d') AS DATE) END AS regular_end,
        CASE WHEN regexp_full_match(seasonDateInfo_postSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonStartDate, '%Y-%m-%d') AS DATE) END AS post_start,
        CASE WHEN regexp_full_match(seasonDateInfo_postSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonEndDate, '%Y-%m-%d') AS DATE) END AS post_end,
        CASE WHEN regexp_full_match(seasonDateInfo_seasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonEndDate, '%Y-%m-%d') AS DATE) END AS season_end,
        CASE WHEN regexp_full_match(seasonDateInfo_offseasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offseasonStartDate, '%Y-%m-%d') AS DATE) END AS off_start,
        CASE WHEN regexp_full_match(seasonDateInfo_offSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offSeasonEndDate, '%Y-%m-%d') AS DATE) END AS off_end
    FROM raw_seasons
    WHERE numGames IS NOT NULL AND numTeams IS NOT NULL
),
stage1 AS (
    SELECT * REPLACE (coalesce(pre_end, season_start) AS pre_end, coalesce(off_start, season_end + 1) AS off_start)
    FROM parsed
),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN regular_end > season_end THEN season_end ELSE regular_end END AS regular_end,
        CASE WHEN first_half_end > second_half_start THEN second_half_start - 1 ELSE first_half_end END AS first_half_end,
        CASE WHEN off_end < off_start THEN NULL ELSE off_end END AS off_end
    )
    FROM stage1
)
-- Per row and repaired column: the parsed value and the value after both repair stages, where they differ.
SELECT p.league_id, p.season, p.sport_id, 'pre_end' AS column_name, p.pre_end AS before, r.pre_end AS after FROM parsed p JOIN repaired r USING (rn) WHERE p.pre_end IS DISTINCT FROM r.pre_end
UNION ALL
SELECT p.league_id, p.season, p.sport_id, 'off_start' AS column_name, p.off_start AS before, r.off_start AS after FROM parsed p JOIN repaired r USING (rn) WHERE p.off_start IS DISTINCT FROM r.off_start
UNION ALL
SELECT p.league_id, p.season, p.sport_id, 'regular_end' AS column_name, p.regular_end AS before, r.regular_end AS after FROM parsed p JOIN repaired r USING (rn) WHERE p.regular_end IS DISTINCT FROM r.regular_end
UNION ALL
SELECT p.league_id, p.season, p.sport_id, 'first_half_end' AS column_name, p.first_half_end AS before, r.first_half_end AS after FROM parsed p JOIN repaired r USING (rn) WHERE p.first_half_end IS DISTINCT FROM r.first_half_end
UNION ALL
SELECT p.league_id, p.season, p.sport_id, 'off_end' AS column_name, p.off_end AS before, r.off_end AS after FROM parsed p JOIN repaired r USING (rn) WHERE p.off_end IS DISTINCT FROM r.off_end
