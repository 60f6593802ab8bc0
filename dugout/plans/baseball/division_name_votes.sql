WITH labels AS (
    SELECT d.id, coalesce(d.name, l.name || '(' || CAST(d.id AS VARCHAR) || ')') AS label
    FROM raw_divisions d LEFT JOIN raw_leagues l ON l.id = d.league_id
),
label_counts AS (SELECT id, label, count(*) AS n FROM labels GROUP BY id, label),
winners AS (SELECT id, label FROM label_counts QUALIFY n = max(n) OVER (PARTITION BY id))
-- Divisions whose settled name joins several tied labels, or has only a null winner.
SELECT id AS division_id, count(*) AS winners,
    coalesce(array_to_string(list_sort(list(label) FILTER (WHERE label IS NOT NULL)), ' | '), '') AS division_name
FROM winners
GROUP BY id
HAVING count(*) > 1 OR count(*) FILTER (WHERE label IS NULL) > 0
