-- Distinct non-null links that do not hold the API link format.
SELECT DISTINCT table_name, id, link FROM (
    SELECT 'raw_sports' AS table_name, id, link FROM raw_sports
    UNION ALL SELECT 'raw_leagues', id, link FROM raw_leagues
    UNION ALL SELECT 'raw_divisions', id, link FROM raw_divisions
    UNION ALL SELECT 'raw_teams', id, link FROM raw_teams
) AS links
WHERE link IS NOT NULL AND NOT regexp_matches(link, '/api/v[0-9](\.[0-9])?/[A-Za-z0-9]')
