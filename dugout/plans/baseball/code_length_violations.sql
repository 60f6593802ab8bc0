-- Sports whose code is longer than three bytes of UTF-8.
SELECT id AS sport_id, code AS sport_code, CAST(strlen(code) AS INTEGER) AS code_bytes
FROM raw_sports
WHERE strlen(code) > 3
