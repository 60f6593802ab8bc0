WITH triples AS (SELECT DISTINCT id, league_id, active, link FROM raw_divisions)
-- Divisions with several distinct (league, active, link) triples.
SELECT id AS division_id, count(*) AS variants,
    coalesce(list_sort(list(DISTINCT league_id) FILTER (WHERE league_id IS NOT NULL)), CAST([] AS BIGINT[])) AS league_ids
FROM triples GROUP BY id HAVING count(*) > 1
