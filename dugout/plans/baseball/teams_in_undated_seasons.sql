-- League-seasons with teams but no calendar row.
SELECT t.league_id, t.season, count(DISTINCT t.id) AS teams
FROM raw_teams t
WHERE t.league_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM raw_seasons s WHERE s.id = t.league_id AND s.season = CAST(t.season AS VARCHAR)
  )
GROUP BY t.league_id, t.season
