-- Team snapshots for seasons 1990 to 1999, all sports.
SELECT * FROM raw_teams WHERE season BETWEEN 1990 AND 1999
