WITH rows_ AS (
    SELECT id, CASE WHEN regexp_full_match(season, '[0-9]+') THEN TRY_CAST(season AS BIGINT) END AS season, league_id FROM raw_divisions
),
settled AS (
    SELECT id, season, min(league_id) AS league_id
    FROM rows_ WHERE season IS NOT NULL
    GROUP BY id, season
    HAVING count(DISTINCT league_id) = 1 AND count(*) FILTER (WHERE league_id IS NULL) = 0
),
ordered AS (
    SELECT *, lag(league_id) OVER (PARTITION BY id ORDER BY season) AS prev FROM settled
)
-- Settled seasons whose league differs from the previous settled season.
SELECT id AS division_id, season, prev AS from_league_id, league_id AS to_league_id
FROM ordered WHERE prev IS NOT NULL AND prev <> league_id
