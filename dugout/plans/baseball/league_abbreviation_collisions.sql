WITH counted AS (
    SELECT id, abbreviation, season, count(*) OVER (PARTITION BY abbreviation) AS n FROM raw_leagues
),
repaired AS (
    SELECT id,
        CASE WHEN n > 1 AND season <> '2026' THEN abbreviation || ' (' || season || ')' ELSE abbreviation END AS league_abbr
    FROM counted
)
-- Abbreviations still shared after disambiguation.
SELECT league_abbr, list_sort(list(id)) AS league_ids, count(*) AS n_rows
FROM repaired
WHERE league_abbr IS NOT NULL
GROUP BY league_abbr
HAVING count(*) > 1
