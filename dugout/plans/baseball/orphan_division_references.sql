-- Team seasons naming a division absent from that season's division snapshot.
SELECT DISTINCT t.id AS team_id, t.season, t.division_id
FROM raw_teams t
WHERE t.division_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM raw_divisions d WHERE d.id = t.division_id AND d.season = CAST(t.season AS VARCHAR)
  )
