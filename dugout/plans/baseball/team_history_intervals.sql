WITH settled AS (
    SELECT id, season, min(struct_pack(n := name, l := locationName, g := league_id, d := division_id)) AS v
    FROM raw_teams GROUP BY id, season
    HAVING count(DISTINCT struct_pack(n := name, l := locationName, g := league_id, d := division_id)) = 1
),
marked AS (
    SELECT *,
        CASE WHEN lag(season) OVER w IS NULL OR season <> lag(season) OVER w + 1 OR lag(v) OVER w IS DISTINCT FROM v
            THEN 1 ELSE 0 END AS starts
    FROM settled WINDOW w AS (PARTITION BY id ORDER BY season)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY season ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
-- Maximal runs of consecutive settled seasons with unchanged values.
SELECT id AS team_id, min(season) AS from_season, max(season) AS to_season,
    any_value(v).n AS team_name, any_value(v).l AS location_name, any_value(v).g AS league_id, any_value(v).d AS division_id
FROM runs GROUP BY id, run
