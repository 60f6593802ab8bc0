-- Locations held by at least 1% of the rows that report a location, with their row counts.
SELECT locationName AS location_name, CAST(count(*) AS DOUBLE) AS est_rows
FROM raw_teams
WHERE locationName IS NOT NULL
GROUP BY locationName
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_teams WHERE locationName IS NOT NULL)
