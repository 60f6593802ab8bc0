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
nulls AS (
    SELECT 'sports' AS table_name, 'sport_id' AS column_name, count(*) FILTER (WHERE sport_id IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'sports' AS table_name, 'sport_code' AS column_name, count(*) FILTER (WHERE sport_code IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'sports' AS table_name, 'sport_name' AS column_name, count(*) FILTER (WHERE sport_name IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'sports' AS table_name, 'sport_abbr' AS column_name, count(*) FILTER (WHERE sport_abbr IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'sports' AS table_name, 'sort_order' AS column_name, count(*) FILTER (WHERE sort_order IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'sports' AS table_name, 'sport_link' AS column_name, count(*) FILTER (WHERE sport_link IS NULL) AS null_rows FROM sports
    UNION ALL SELECT 'leagues' AS table_name, 'league_id' AS column_name, count(*) FILTER (WHERE league_id IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'league_name' AS column_name, count(*) FILTER (WHERE league_name IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'league_abbr' AS column_name, count(*) FILTER (WHERE league_abbr IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'last_season' AS column_name, count(*) FILTER (WHERE last_season IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'sort_order' AS column_name, count(*) FILTER (WHERE sort_order IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'leagues' AS table_name, 'league_link' AS column_name, count(*) FILTER (WHERE league_link IS NULL) AS null_rows FROM leagues
    UNION ALL SELECT 'seasons' AS table_name, 'league_id' AS column_name, count(*) FILTER (WHERE league_id IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'sport_id' AS column_name, count(*) FILTER (WHERE sport_id IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'n_games' AS column_name, count(*) FILTER (WHERE n_games IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'n_teams' AS column_name, count(*) FILTER (WHERE n_teams IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'has_divisions' AS column_name, count(*) FILTER (WHERE has_divisions IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'has_split_season' AS column_name, count(*) FILTER (WHERE has_split_season IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'n_wildcard_teams' AS column_name, count(*) FILTER (WHERE n_wildcard_teams IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'pre_start' AS column_name, count(*) FILTER (WHERE pre_start IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'pre_end' AS column_name, count(*) FILTER (WHERE pre_end IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'season_start' AS column_name, count(*) FILTER (WHERE season_start IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'regular_start' AS column_name, count(*) FILTER (WHERE regular_start IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'regular_end' AS column_name, count(*) FILTER (WHERE regular_end IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'season_end' AS column_name, count(*) FILTER (WHERE season_end IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'seasons' AS table_name, 'off_start' AS column_name, count(*) FILTER (WHERE off_start IS NULL) AS null_rows FROM seasons
    UNION ALL SELECT 'divisions' AS table_name, 'division_id' AS column_name, count(*) FILTER (WHERE division_id IS NULL) AS null_rows FROM divisions
    UNION ALL SELECT 'divisions' AS table_name, 'division_name' AS column_name, count(*) FILTER (WHERE division_name IS NULL) AS null_rows FROM divisions
    UNION ALL SELECT 'divisions' AS table_name, 'league_id' AS column_name, count(*) FILTER (WHERE league_id IS NULL) AS null_rows FROM divisions
    UNION ALL SELECT 'divisions' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM divisions
    UNION ALL SELECT 'divisions' AS table_name, 'division_link' AS column_name, count(*) FILTER (WHERE division_link IS NULL) AS null_rows FROM divisions
    UNION ALL SELECT 'division_seasons' AS table_name, 'division_id' AS column_name, count(*) FILTER (WHERE division_id IS NULL) AS null_rows FROM division_seasons
    UNION ALL SELECT 'division_seasons' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_rows FROM division_seasons
    UNION ALL SELECT 'teams' AS table_name, 'team_id' AS column_name, count(*) FILTER (WHERE team_id IS NULL) AS null_rows FROM teams
    UNION ALL SELECT 'teams' AS table_name, 'team_link' AS column_name, count(*) FILTER (WHERE team_link IS NULL) AS null_rows FROM teams
    UNION ALL SELECT 'teams' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM teams
    UNION ALL SELECT 'team_seasons' AS table_name, 'team_id' AS column_name, count(*) FILTER (WHERE team_id IS NULL) AS null_rows FROM team_seasons
    UNION ALL SELECT 'team_seasons' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS null_rows FROM team_seasons
    UNION ALL SELECT 'team_seasons' AS table_name, 'team_name' AS column_name, count(*) FILTER (WHERE team_name IS NULL) AS null_rows FROM team_seasons
    UNION ALL SELECT 'team_seasons' AS table_name, 'team_code' AS column_name, count(*) FILTER (WHERE team_code IS NULL) AS null_rows FROM team_seasons
    UNION ALL SELECT 'team_seasons' AS table_name, 'league_id' AS column_name, count(*) FILTER (WHERE league_id IS NULL) AS null_rows FROM team_seasons
    UNION ALL SELECT 'team_seasons' AS table_name, 'sport_id' AS column_name, count(*) FILTER (WHERE sport_id IS NULL) AS null_rows FROM team_seasons
)
-- Nulls per curated not-null column.
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM nulls WHERE null_rows > 0
