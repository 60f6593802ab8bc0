-- Division rows with a null name and the label built from the league.
SELECT d.id AS division_id, d.season, d.league_id, l.name || '(' || CAST(d.id AS VARCHAR) || ')' AS label
FROM raw_divisions d LEFT JOIN raw_leagues l ON l.id = d.league_id
WHERE d.name IS NULL
