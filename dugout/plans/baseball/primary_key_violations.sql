WITH seasons AS (
    SELECT id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season, sport_id FROM raw_seasons
    WHERE numGames IS NOT NULL AND numTeams IS NOT NULL
),
keys AS (
    SELECT 'sports' AS table_name, count(*) AS n FROM raw_sports GROUP BY id
    UNION ALL SELECT 'leagues', count(*) FROM raw_leagues GROUP BY id
    UNION ALL SELECT 'seasons', count(*) FROM seasons GROUP BY id, season, sport_id
    UNION ALL SELECT 'divisions', count(*) FROM (SELECT DISTINCT id, league_id, active, link FROM raw_divisions) AS d GROUP BY id, league_id
    UNION ALL SELECT 'division_seasons', count(*) FROM raw_divisions GROUP BY id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END
    UNION ALL SELECT 'teams', count(*) FROM (SELECT DISTINCT id, active, link FROM raw_teams) AS t GROUP BY id
    UNION ALL SELECT 'team_seasons', count(*) FROM raw_teams GROUP BY id, season, coalesce(league_id, -1)
),
tables AS (
    SELECT * FROM (VALUES ('sports'), ('leagues'), ('seasons'), ('divisions'), ('division_seasons'), ('teams'), ('team_seasons'))
        AS v(table_name)
)
-- Repeated primary keys per curated table, all seven listed.
SELECT t.table_name, count(k.n) AS repeated_keys, CAST(coalesce(sum(k.n), 0) AS BIGINT) AS failing_rows
FROM tables t LEFT JOIN (SELECT * FROM keys WHERE n > 1) AS k ON k.table_name = t.table_name
GROUP BY t.table_name
