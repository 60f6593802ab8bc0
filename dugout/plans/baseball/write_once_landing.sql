-- The first write stays: the whole raw team table.
SELECT * FROM raw_teams
