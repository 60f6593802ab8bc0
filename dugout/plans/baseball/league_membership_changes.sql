WITH settled AS (
    SELECT id, season, min(coalesce(league_id, -1)) AS league FROM raw_teams
    GROUP BY id, season HAVING count(DISTINCT coalesce(league_id, -1)) = 1
),
ordered AS (SELECT *, lag(league) OVER (PARTITION BY id ORDER BY season) AS prev FROM settled)
-- Settled seasons whose league differs from the previous settled season.
SELECT id AS team_id, season, prev AS from_league_id, league AS to_league_id
FROM ordered WHERE prev IS NOT NULL AND prev <> league
