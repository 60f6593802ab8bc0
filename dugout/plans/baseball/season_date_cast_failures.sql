WITH cells AS (
    UNPIVOT (SELECT id, season, COLUMNS('seasonDateInfo_.*Date') FROM raw_seasons)
    ON COLUMNS('seasonDateInfo_.*Date') INTO NAME field VALUE value
)
-- Calendar texts that are not exactly yyyy-MM-dd naming a real date.
SELECT id AS league_id, season, replace(field, 'seasonDateInfo_', '') AS field, value
FROM cells
WHERE NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)
