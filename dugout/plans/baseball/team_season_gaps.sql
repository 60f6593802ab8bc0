-- Teams whose listed seasons skip years between their first and last.
SELECT id AS team_id, min(season) AS first_season, max(season) AS last_season,
    count(DISTINCT season) AS listed_seasons,
    max(season) - min(season) + 1 - count(DISTINCT season) AS missing_seasons
FROM raw_teams GROUP BY id
HAVING max(season) - min(season) + 1 - count(DISTINCT season) > 0
