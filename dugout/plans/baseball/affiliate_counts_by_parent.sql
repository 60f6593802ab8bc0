WITH listed AS (SELECT DISTINCT id, season FROM raw_teams)
-- Affiliates per parent and season, and whether the parent is listed that season.
SELECT a.parent_org_id, a.season, a.affiliates, l.id IS NOT NULL AS parent_listed
FROM (
    SELECT parentOrgId AS parent_org_id, season, count(DISTINCT id) AS affiliates
    FROM raw_teams WHERE parentOrgId IS NOT NULL GROUP BY parentOrgId, season
) AS a
LEFT JOIN listed l ON l.id = a.parent_org_id AND l.season = a.season
