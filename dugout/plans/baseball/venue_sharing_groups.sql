WITH RECURSIVE
links AS (SELECT DISTINCT id, venue_id FROM raw_teams WHERE venue_id IS NOT NULL),
hubs AS (SELECT venue_id, min(id) AS hub FROM links GROUP BY venue_id),
edges AS (
    SELECT l.id AS a, h.hub AS b FROM links l JOIN hubs h USING (venue_id) WHERE l.id <> h.hub
    UNION
    SELECT h.hub, l.id FROM links l JOIN hubs h USING (venue_id) WHERE l.id <> h.hub
),
teams AS (SELECT DISTINCT id FROM raw_teams),
reach(node, origin) AS (
    SELECT id, id FROM teams
    UNION
    SELECT e.b, r.origin FROM reach r JOIN edges e ON e.a = r.node
),
groups AS (SELECT node AS team_id, min(origin) AS group_id FROM reach GROUP BY node)
-- Teams grouped through shared venues, transitively; the group id is its smallest team id.
SELECT team_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
