WITH observed AS (
    SELECT coalesce(league_id, -1) AS league_id, season, count(DISTINCT id) AS observed_teams
    FROM raw_teams GROUP BY coalesce(league_id, -1), season
),
declared AS (
    SELECT id AS league_id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season,
        CASE WHEN count(DISTINCT numTeams) = 1 THEN max(numTeams) END AS declared_teams
    FROM raw_seasons
    GROUP BY 1, 2
)
-- Observed distinct teams per league-season beside the declared team count.
SELECT o.league_id, o.season, o.observed_teams, d.declared_teams
FROM observed o LEFT JOIN declared d ON d.league_id = o.league_id AND d.season = o.season
