-- The study's summary with one row per community and figure.
SELECT subreddit, measure, value
FROM (SELECT subreddit, CAST(COLUMNS(* EXCLUDE (subreddit, release_date)) AS DOUBLE)
      FROM ({{release_study}}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (subreddit))))
