WITH pairs AS (SELECT DISTINCT id, active, link FROM raw_teams)
-- Teams with several distinct (active, link) pairs.
SELECT id AS team_id, count(*) AS variants,
    coalesce(list_sort(list(DISTINCT active) FILTER (WHERE active IS NOT NULL)), CAST([] AS BOOLEAN[])) AS active_values,
    coalesce(list_sort(list(DISTINCT link) FILTER (WHERE link IS NOT NULL)), CAST([] AS VARCHAR[])) AS links
FROM pairs GROUP BY id HAVING count(*) > 1
