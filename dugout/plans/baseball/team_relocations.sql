WITH settled AS (
    SELECT id, season, min(locationName) AS loc FROM raw_teams
    GROUP BY id, season
    HAVING count(DISTINCT locationName) = 1 AND count(*) FILTER (WHERE locationName IS NULL) = 0
),
ordered AS (SELECT *, lag(loc) OVER (PARTITION BY id ORDER BY season) AS prev FROM settled)
-- Known seasons whose location differs from the previous known season.
SELECT id AS team_id, season, prev AS from_location, loc AS to_location
FROM ordered WHERE prev IS NOT NULL AND prev <> loc
