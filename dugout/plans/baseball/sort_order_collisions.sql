WITH shifted AS (
    SELECT id, name LIKE '%CONCEBE%' AS moved,
        CASE WHEN name LIKE '%CONCEBE%' THEN sortOrder + 1 ELSE sortOrder END AS sort_order
    FROM raw_leagues
)
-- Sort orders held by several leagues after the offset.
SELECT sort_order, list_sort(list(id)) AS league_ids, count(*) FILTER (WHERE moved) AS shifted
FROM shifted
WHERE sort_order IS NOT NULL
GROUP BY sort_order
HAVING count(*) > 1
