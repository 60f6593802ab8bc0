WITH sports AS (
    SELECT id AS sport_id, code AS sport_code, name AS sport_name, abbreviation AS sport_abbr,
        sortOrder AS sort_order, link AS sport_link
    FROM raw_sports
),
league_counts AS (SELECT *, count(*) OVER (PARTITION BY abbreviation) AS _n FROM raw_leagues),
leagues AS (
    SELECT id AS league_id, name AS league_name,
        CASE WHEN _n > 1 AND season <> '2026' THEN abbreviation || ' (' || season || ')' ELSE abbreviation END AS league_abbr,
        CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS last_season,
        (season IS NOT NULL AND CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END IS NULL) AS _cast_last_season,
        active AS is_active,
        CASE WHEN name LIKE '%CONCEBE%' THEN sortOrder + 1 ELSE sortOrder END AS sort_order,
        link AS league_link
    FROM league_counts
),
season_parsed AS (
    SELECT id AS league_id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season,
        (season IS NOT NULL AND CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END IS NULL) AS _cast_season,
        sport_id, numGames AS n_games, numTeams AS n_teams, divisionsInUse AS has_divisions,
        coalesce(hasSplitSeason, false) AS has_split_season, coalesce(numWildcardTeams, 0) AS n_wildcard_teams,
        CASE WHEN regexp_full_match(seasonDateInfo_preSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonStartDate, '%Y-%m-%d') AS DATE) END AS pre_start, (seasonDateInfo_preSeasonStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_preSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_pre_start,
        CASE WHEN regexp_full_match(seasonDateInfo_preSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonEndDate, '%Y-%m-%d') AS DATE) END AS pre_end, (seasonDateInfo_preSeasonEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_preSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_preSeasonEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_pre_end,
        CASE WHEN regexp_full_match(seasonDateInfo_springStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springStartDate, '%Y-%m-%d') AS DATE) END AS spring_start, (seasonDateInfo_springStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_springStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_spring_start,
        CASE WHEN regexp_full_match(seasonDateInfo_springEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springEndDate, '%Y-%m-%d') AS DATE) END AS spring_end, (seasonDateInfo_springEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_springEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_springEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_spring_end,
        CASE WHEN regexp_full_match(seasonDateInfo_seasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonStartDate, '%Y-%m-%d') AS DATE) END AS season_start, (seasonDateInfo_seasonStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_seasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_season_start,
        CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonStartDate, '%Y-%m-%d') AS DATE) END AS regular_start, (seasonDateInfo_regularSeasonStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_regular_start,
        CASE WHEN regexp_full_match(seasonDateInfo_lastDate1stHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_lastDate1stHalf, '%Y-%m-%d') AS DATE) END AS first_half_end, (seasonDateInfo_lastDate1stHalf IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_lastDate1stHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_lastDate1stHalf, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_first_half_end,
        CASE WHEN regexp_full_match(seasonDateInfo_allStarDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_allStarDate, '%Y-%m-%d') AS DATE) END AS all_star_game, (seasonDateInfo_allStarDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_allStarDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_allStarDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_all_star_game,
        CASE WHEN regexp_full_match(seasonDateInfo_firstDate2ndHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_firstDate2ndHalf, '%Y-%m-%d') AS DATE) END AS second_half_start, (seasonDateInfo_firstDate2ndHalf IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_firstDate2ndHalf, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_firstDate2ndHalf, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_second_half_start,
        CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonEndDate, '%Y-%m-%d') AS DATE) END AS regular_end, (seasonDateInfo_regularSeasonEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_regularSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_regularSeasonEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_regular_end,
        CASE WHEN regexp_full_match(seasonDateInfo_postSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonStartDate, '%Y-%m-%d') AS DATE) END AS post_start, (seasonDateInfo_postSeasonStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_postSeasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_post_start,
        CASE WHEN regexp_full_match(seasonDateInfo_postSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonEndDate, '%Y-%m-%d') AS DATE) END AS post_end, (seasonDateInfo_postSeasonEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_postSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_postSeasonEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_post_end,
        CASE WHEN regexp_full_match(seasonDateInfo_seasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonEndDate, '%Y-%m-%d') AS DATE) END AS season_end, (seasonDateInfo_seasonEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_seasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_seasonEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_season_end,
        CASE WHEN regexp_full_match(seasonDateInfo_offseasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offseasonStartDate, '%Y-%m-%d') AS DATE) END AS off_start, (seasonDateInfo_offseasonStartDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_offseasonStartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offseasonStartDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_off_start,
        CASE WHEN regexp_full_match(seasonDateInfo_offSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offSeasonEndDate, '%Y-%m-%d') AS DATE) END AS off_end, (seasonDateInfo_offSeasonEndDate IS NOT NULL AND CASE WHEN regexp_full_match(seasonDateInfo_offSeasonEndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(seasonDateInfo_offSeasonEndDate, '%Y-%m-%d') AS DATE) END IS NULL) AS _cast_off_end
    FROM raw_seasons
    WHERE numGames IS NOT NULL AND numTeams IS NOT NULL
),
season_stage1 AS (
    SELECT * REPLACE (coalesce(pre_end, season_start) AS pre_end, coalesce(off_start, season_end + 1) AS off_start)
    FROM season_parsed
),
seasons AS (
    SELECT * REPLACE (
        CASE WHEN regular_end > season_end THEN season_end ELSE regular_end END AS regular_end,
        CASE WHEN first_half_end > second_half_start THEN second_half_start - 1 ELSE first_half_end END AS first_half_end,
        CASE WHEN off_end < off_start THEN NULL ELSE off_end END AS off_end
    )
    FROM season_stage1
),
labels AS (
    SELECT d.*, coalesce(d.name, l.name || '(' || CAST(d.id AS VARCHAR) || ')') AS label
    FROM raw_divisions d LEFT JOIN raw_leagues l ON l.id = d.league_id
),
label_counts AS (SELECT id, label, count(*) AS n FROM labels GROUP BY id, label),
winners AS (SELECT id, label FROM label_counts QUALIFY n = max(n) OVER (PARTITION BY id)),
canonical AS (
    SELECT id, coalesce(array_to_string(list_sort(list(label) FILTER (WHERE label IS NOT NULL)), ' | '), '') AS name
    FROM winners GROUP BY id
),
divisions AS (
    SELECT DISTINCT d.id AS division_id, c.name AS division_name, d.league_id, d.active AS is_active, d.link AS division_link
    FROM raw_divisions d JOIN canonical c ON c.id = d.id
),
division_seasons AS (
    SELECT id AS division_id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season,
        (season IS NOT NULL AND CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END IS NULL) AS _cast_season
    FROM raw_divisions
),
teams AS (SELECT DISTINCT id AS team_id, link AS team_link, active AS is_active FROM raw_teams),
location_counts AS (
    SELECT id, locationName, count(*) AS n FROM raw_teams WHERE locationName IS NOT NULL GROUP BY id, locationName
),
location_modes AS (
    SELECT id, locationName FROM location_counts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, locationName) = 1
),
team_seasons AS (
    SELECT t.id AS team_id, t.season, t.name AS team_name, t.teamCode AS team_code,
        coalesce(t.league_id, -1) AS league_id, t.sport_id, t.division_id,
        coalesce(t.locationName, m.locationName) AS location_name, t.venue_id,
        t.springLeague_id AS spring_league_id, t.springVenue_id AS spring_venue_id, t.parentOrgId AS parent_org_id
    FROM raw_teams t LEFT JOIN location_modes m ON m.id = t.id
),
valid_sports AS (
    SELECT * FROM sports t WHERE NOT coalesce(sport_id IS NULL, false)
        AND NOT coalesce((sport_id < 0 OR sport_id > 4294967295), false)
        AND NOT coalesce(sport_code IS NULL, false)
        AND NOT coalesce(strlen(sport_code) > 3, false)
        AND NOT coalesce(sport_name IS NULL, false)
        AND NOT coalesce(sport_abbr IS NULL, false)
        AND NOT coalesce(sort_order IS NULL, false)
        AND NOT coalesce((sort_order < 0 OR sort_order > 4294967295), false)
        AND NOT coalesce(sport_link IS NULL, false)
        AND NOT coalesce(NOT regexp_matches(sport_link, '/api/v[0-9](\.[0-9])?/[A-Za-z0-9]'), false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sport_id FROM sports GROUP BY sport_id HAVING count(*) > 1) AS g WHERE g.sport_id IS NOT DISTINCT FROM t.sport_id)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sport_code FROM sports WHERE sport_code IS NOT NULL GROUP BY sport_code HAVING count(*) > 1) AS g WHERE g.sport_code IS NOT DISTINCT FROM t.sport_code)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sport_name FROM sports WHERE sport_name IS NOT NULL GROUP BY sport_name HAVING count(*) > 1) AS g WHERE g.sport_name IS NOT DISTINCT FROM t.sport_name)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sport_abbr FROM sports WHERE sport_abbr IS NOT NULL GROUP BY sport_abbr HAVING count(*) > 1) AS g WHERE g.sport_abbr IS NOT DISTINCT FROM t.sport_abbr)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sort_order FROM sports WHERE sort_order IS NOT NULL GROUP BY sort_order HAVING count(*) > 1) AS g WHERE g.sort_order IS NOT DISTINCT FROM t.sort_order)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sport_link FROM sports WHERE sport_link IS NOT NULL GROUP BY sport_link HAVING count(*) > 1) AS g WHERE g.sport_link IS NOT DISTINCT FROM t.sport_link)
),
valid_leagues AS (
    SELECT * FROM leagues t WHERE NOT coalesce(league_id IS NULL, false)
        AND NOT coalesce((league_id < 0 OR league_id > 4294967295), false)
        AND NOT coalesce(league_name IS NULL, false)
        AND NOT coalesce(league_abbr IS NULL, false)
        AND NOT coalesce(last_season IS NULL, false)
        AND NOT coalesce((last_season < 0 OR last_season > 4294967295), false)
        AND NOT coalesce(_cast_last_season, false)
        AND NOT coalesce(is_active IS NULL, false)
        AND NOT coalesce(sort_order IS NULL, false)
        AND NOT coalesce((sort_order < 0 OR sort_order > 4294967295), false)
        AND NOT coalesce(league_link IS NULL, false)
        AND NOT coalesce(NOT regexp_matches(league_link, '/api/v[0-9](\.[0-9])?/[A-Za-z0-9]'), false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT league_id FROM leagues GROUP BY league_id HAVING count(*) > 1) AS g WHERE g.league_id IS NOT DISTINCT FROM t.league_id)
        AND NOT EXISTS (SELECT 1 FROM (SELECT league_abbr FROM leagues WHERE league_abbr IS NOT NULL GROUP BY league_abbr HAVING count(*) > 1) AS g WHERE g.league_abbr IS NOT DISTINCT FROM t.league_abbr)
        AND NOT EXISTS (SELECT 1 FROM (SELECT sort_order FROM leagues WHERE sort_order IS NOT NULL GROUP BY sort_order HAVING count(*) > 1) AS g WHERE g.sort_order IS NOT DISTINCT FROM t.sort_order)
        AND NOT EXISTS (SELECT 1 FROM (SELECT league_link FROM leagues WHERE league_link IS NOT NULL GROUP BY league_link HAVING count(*) > 1) AS g WHERE g.league_link IS NOT DISTINCT FROM t.league_link)
),
valid_seasons AS (
    SELECT * FROM seasons t WHERE NOT coalesce(league_id IS NULL, false)
        AND NOT coalesce((league_id < 0 OR league_id > 4294967295), false)
        AND NOT coalesce(season IS NULL, false)
        AND NOT coalesce((season < 0 OR season > 4294967295), false)
        AND NOT coalesce(_cast_season, false)
        AND NOT coalesce(sport_id IS NULL, false)
        AND NOT coalesce((sport_id < 0 OR sport_id > 4294967295), false)
        AND NOT coalesce(n_games IS NULL, false)
        AND NOT coalesce((n_games < 0 OR n_games > 4294967295), false)
        AND NOT coalesce(n_teams IS NULL, false)
        AND NOT coalesce((n_teams < 0 OR n_teams > 4294967295), false)
        AND NOT coalesce(has_divisions IS NULL, false)
        AND NOT coalesce(has_split_season IS NULL, false)
        AND NOT coalesce(n_wildcard_teams IS NULL, false)
        AND NOT coalesce((n_wildcard_teams < 0 OR n_wildcard_teams > 4294967295), false)
        AND NOT coalesce(pre_start IS NULL, false)
        AND NOT coalesce(_cast_pre_start, false)
        AND NOT coalesce(pre_end IS NULL, false)
        AND NOT coalesce(_cast_pre_end, false)
        AND NOT coalesce(_cast_spring_start, false)
        AND NOT coalesce(_cast_spring_end, false)
        AND NOT coalesce(season_start IS NULL, false)
        AND NOT coalesce(_cast_season_start, false)
        AND NOT coalesce(regular_start IS NULL, false)
        AND NOT coalesce(_cast_regular_start, false)
        AND NOT coalesce(_cast_first_half_end, false)
        AND NOT coalesce(_cast_all_star_game, false)
        AND NOT coalesce(_cast_second_half_start, false)
        AND NOT coalesce(regular_end IS NULL, false)
        AND NOT coalesce(_cast_regular_end, false)
        AND NOT coalesce(_cast_post_start, false)
        AND NOT coalesce(_cast_post_end, false)
        AND NOT coalesce(season_end IS NULL, false)
        AND NOT coalesce(_cast_season_end, false)
        AND NOT coalesce(off_start IS NULL, false)
        AND NOT coalesce(_cast_off_start, false)
        AND NOT coalesce(_cast_off_end, false)
        AND NOT coalesce(NOT coalesce(pre_start <= pre_end AND pre_end <= season_start AND season_start < season_end AND season_start <= regular_start AND regular_start < regular_end AND regular_end <= season_end AND regular_end <= off_start AND (off_start < off_end OR off_end IS NULL) AND first_half_end <= second_half_start, true), false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT league_id, season, sport_id FROM seasons GROUP BY league_id, season, sport_id HAVING count(*) > 1) AS g WHERE g.league_id IS NOT DISTINCT FROM t.league_id AND g.season IS NOT DISTINCT FROM t.season AND g.sport_id IS NOT DISTINCT FROM t.sport_id)
),
valid_division_seasons AS (
    SELECT * FROM division_seasons t WHERE NOT coalesce(division_id IS NULL, false)
        AND NOT coalesce((division_id < 0 OR division_id > 4294967295), false)
        AND NOT coalesce(season IS NULL, false)
        AND NOT coalesce((season < 0 OR season > 4294967295), false)
        AND NOT coalesce(_cast_season, false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT division_id, season FROM division_seasons GROUP BY division_id, season HAVING count(*) > 1) AS g WHERE g.division_id IS NOT DISTINCT FROM t.division_id AND g.season IS NOT DISTINCT FROM t.season)
),
valid_teams AS (
    SELECT * FROM teams t WHERE NOT coalesce(team_id IS NULL, false)
        AND NOT coalesce((team_id < 0 OR team_id > 4294967295), false)
        AND NOT coalesce(team_link IS NULL, false)
        AND NOT coalesce(NOT regexp_matches(team_link, '/api/v[0-9](\.[0-9])?/[A-Za-z0-9]'), false)
        AND NOT coalesce(is_active IS NULL, false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT team_id FROM teams GROUP BY team_id HAVING count(*) > 1) AS g WHERE g.team_id IS NOT DISTINCT FROM t.team_id)
        AND NOT EXISTS (SELECT 1 FROM (SELECT team_link FROM teams WHERE team_link IS NOT NULL GROUP BY team_link HAVING count(*) > 1) AS g WHERE g.team_link IS NOT DISTINCT FROM t.team_link)
),
valid_team_seasons AS (
    SELECT * FROM team_seasons t WHERE NOT coalesce(team_id IS NULL, false)
        AND NOT coalesce((team_id < 0 OR team_id > 4294967295), false)
        AND NOT coalesce(season IS NULL, false)
        AND NOT coalesce((season < 0 OR season > 4294967295), false)
        AND NOT coalesce(team_name IS NULL, false)
        AND NOT coalesce(team_code IS NULL, false)
        AND NOT coalesce(league_id IS NULL, false)
        AND NOT coalesce((league_id < -2147483648 OR league_id > 2147483647), false)
        AND NOT coalesce(sport_id IS NULL, false)
        AND NOT coalesce((sport_id < 0 OR sport_id > 4294967295), false)
        AND NOT coalesce((division_id < 0 OR division_id > 4294967295), false)
        AND NOT coalesce((venue_id < 0 OR venue_id > 4294967295), false)
        AND NOT coalesce((spring_league_id < 0 OR spring_league_id > 4294967295), false)
        AND NOT coalesce((spring_venue_id < 0 OR spring_venue_id > 4294967295), false)
        AND NOT coalesce((parent_org_id < 0 OR parent_org_id > 4294967295), false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT team_id, season, league_id FROM team_seasons GROUP BY team_id, season, league_id HAVING count(*) > 1) AS g WHERE g.team_id IS NOT DISTINCT FROM t.team_id AND g.season IS NOT DISTINCT FROM t.season AND g.league_id IS NOT DISTINCT FROM t.league_id)
),
labels_v AS (
    SELECT d.*, coalesce(d.name, l.league_name || '(' || CAST(d.id AS VARCHAR) || ')') AS label
    FROM raw_divisions d LEFT JOIN valid_leagues l ON l.league_id = d.league_id
),
label_counts_v AS (SELECT id, label, count(*) AS n FROM labels_v GROUP BY id, label),
winners_v AS (SELECT id, label FROM label_counts_v QUALIFY n = max(n) OVER (PARTITION BY id)),
canonical_v AS (
    SELECT id, coalesce(array_to_string(list_sort(list(label) FILTER (WHERE label IS NOT NULL)), ' | '), '') AS name
    FROM winners_v GROUP BY id
),
divisions_v AS (
    SELECT DISTINCT d.id AS division_id, c.name AS division_name, d.league_id, d.active AS is_active, d.link AS division_link
    FROM raw_divisions d JOIN canonical_v c ON c.id = d.id
),
valid_divisions_v AS (
    SELECT * FROM divisions_v t WHERE NOT coalesce(division_id IS NULL, false)
        AND NOT coalesce((division_id < 0 OR division_id > 4294967295), false)
        AND NOT coalesce(division_name IS NULL, false)
        AND NOT coalesce(league_id IS NULL, false)
        AND NOT coalesce((league_id < 0 OR league_id > 4294967295), false)
        AND NOT coalesce(is_active IS NULL, false)
        AND NOT coalesce(division_link IS NULL, false)
        AND NOT coalesce(NOT regexp_matches(division_link, '/api/v[0-9](\.[0-9])?/[A-Za-z0-9]'), false)
        AND NOT EXISTS (SELECT 1 FROM (SELECT division_id, league_id FROM divisions_v GROUP BY division_id, league_id HAVING count(*) > 1) AS g WHERE g.division_id IS NOT DISTINCT FROM t.division_id AND g.league_id IS NOT DISTINCT FROM t.league_id)
        AND NOT EXISTS (SELECT 1 FROM (SELECT division_name FROM divisions_v WHERE division_name IS NOT NULL GROUP BY division_name HAVING count(*) > 1) AS g WHERE g.division_name IS NOT DISTINCT FROM t.division_name)
        AND NOT EXISTS (SELECT 1 FROM (SELECT division_link FROM divisions_v WHERE division_link IS NOT NULL GROUP BY division_link HAVING count(*) > 1) AS g WHERE g.division_link IS NOT DISTINCT FROM t.division_link)
),
known AS (SELECT league_id FROM valid_leagues UNION SELECT -1),
shared_sports AS (SELECT sport_id FROM valid_sports INTERSECT SELECT sport_id FROM valid_seasons),
kept AS (
    SELECT 'sports' AS table_name, count(*) AS n FROM valid_sports WHERE sport_id IN (SELECT sport_id FROM shared_sports)
    UNION ALL SELECT 'leagues', count(*) FROM valid_leagues
    UNION ALL SELECT 'seasons', count(*) FROM valid_seasons
        WHERE sport_id IN (SELECT sport_id FROM shared_sports) AND league_id IN (SELECT league_id FROM known)
    UNION ALL SELECT 'divisions', count(*) FROM valid_divisions_v WHERE league_id IN (SELECT league_id FROM known)
    UNION ALL SELECT 'division_seasons', count(*) FROM valid_division_seasons
    UNION ALL SELECT 'teams', count(*) FROM valid_teams
    UNION ALL SELECT 'team_seasons', count(*) FROM valid_team_seasons WHERE league_id IN (SELECT league_id FROM known)
),
total AS (
    SELECT 'sports' AS table_name, count(*) AS n FROM sports
    UNION ALL SELECT 'leagues', count(*) FROM leagues
    UNION ALL SELECT 'seasons', count(*) FROM seasons
    UNION ALL SELECT 'divisions', count(*) FROM divisions_v
    UNION ALL SELECT 'division_seasons', count(*) FROM division_seasons
    UNION ALL SELECT 'teams', count(*) FROM teams
    UNION ALL SELECT 'team_seasons', count(*) FROM team_seasons
)
-- Rows kept and rejected per curated table after checks and the cross-table filters.
SELECT t.table_name, k.n AS kept_rows, t.n - k.n AS rejected_rows FROM total t JOIN kept k USING (table_name)
