-- Distinct teams and non-null leagues per sport and season.
SELECT sport_id, season, count(DISTINCT id) AS teams, count(DISTINCT league_id) AS leagues
FROM raw_teams GROUP BY sport_id, season
