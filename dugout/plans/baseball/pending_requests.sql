WITH classified AS (
    SELECT *,
        CASE
            WHEN status <> 200 THEN 'status'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN json_extract(body, '$."' || endpoint || '"') IS NULL THEN 'missing_key'
            WHEN json_type(json_extract(body, '$."' || endpoint || '"')) <> 'ARRAY' THEN 'null_records'
        END AS reason
    FROM api_responses
),
wanted AS (
    SELECT 'sports' AS dataset, CAST(NULL AS INTEGER) AS season, CAST(s AS BIGINT) AS sport_id
    FROM (VALUES (NULL), (15), (5442)) AS v(s)
    UNION ALL SELECT 'leagues', NULL, NULL
    UNION ALL SELECT 'seasons', NULL, NULL
    UNION ALL SELECT 'divisions', CAST(y AS INTEGER), NULL FROM range(1963, 2027) AS t(y)
    UNION ALL SELECT 'teams', CAST(y AS INTEGER), NULL FROM range(1871, 2027) AS t(y)
),
done AS (SELECT DISTINCT dataset, season, sport_id FROM classified WHERE reason IS NULL)
-- Wanted requests with no accepted response, and request keys tried but never accepted.
SELECT w.dataset, w.season, w.sport_id, CAST(NULL AS BIGINT) AS page_offset
FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM done
    WHERE done.dataset = w.dataset AND done.season IS NOT DISTINCT FROM w.season
      AND done.sport_id IS NOT DISTINCT FROM w.sport_id
)
UNION
SELECT dataset, season, sport_id, page_offset
FROM classified
GROUP BY dataset, season, sport_id, page_offset
HAVING count(*) FILTER (WHERE reason IS NULL) = 0
