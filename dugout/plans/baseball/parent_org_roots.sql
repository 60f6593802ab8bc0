WITH RECURSIVE
latest AS (SELECT id, max(season) AS season FROM raw_teams GROUP BY id),
parents AS (
    SELECT l.id AS node, min(t.parentOrgId) AS parent
    FROM latest l JOIN raw_teams t ON t.id = l.id AND t.season = l.season
    GROUP BY l.id
),
walk(start, node, depth, path, looped) AS (
    SELECT node, node, 0, [node], false FROM parents
    UNION ALL
    SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
    FROM walk w JOIN parents p ON p.node = w.node
    WHERE p.parent IS NOT NULL AND NOT w.looped
),
ends AS (
    SELECT start, bool_or(looped) AS in_cycle, arg_max(node, depth) AS root, max(depth) AS depth
    FROM walk GROUP BY start
)
-- Each team's top parent organisation and chain depth; chains that revisit a node are loops.
SELECT start AS team_id,
    CASE WHEN in_cycle THEN NULL ELSE root END AS root_id,
    CASE WHEN in_cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
    in_cycle
FROM ends
