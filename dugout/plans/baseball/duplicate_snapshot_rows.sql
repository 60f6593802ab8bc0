-- Distinct rows that occur more than once in a raw table, with their copies.
SELECT 'raw_sports' AS table_name, id, CAST(NULL AS VARCHAR) AS season, copies
FROM (SELECT *, count(*) AS copies FROM raw_sports GROUP BY ALL HAVING count(*) > 1) AS s
UNION ALL
SELECT 'raw_seasons', id, CAST(season AS VARCHAR), copies
FROM (SELECT *, count(*) AS copies FROM raw_seasons GROUP BY ALL HAVING count(*) > 1) AS s
UNION ALL
SELECT 'raw_divisions', id, CAST(season AS VARCHAR), copies
FROM (SELECT *, count(*) AS copies FROM raw_divisions GROUP BY ALL HAVING count(*) > 1) AS s
UNION ALL
SELECT 'raw_teams', id, CAST(season AS VARCHAR), copies
FROM (SELECT *, count(*) AS copies FROM raw_teams GROUP BY ALL HAVING count(*) > 1) AS s
