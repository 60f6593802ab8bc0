WITH counts AS (
    SELECT id, locationName, count(*) AS n FROM raw_teams WHERE locationName IS NOT NULL GROUP BY id, locationName
),
modes AS (
    SELECT id, locationName, n FROM counts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, locationName) = 1
)
-- Rows with a null location whose team has a most frequent location.
SELECT t.id AS team_id, t.season, m.locationName AS location_name, m.n AS votes
FROM raw_teams t JOIN modes m ON m.id = t.id
WHERE t.locationName IS NULL
