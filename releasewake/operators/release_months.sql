-- Each release once, with its month as a running number and its date.
SELECT DISTINCT subreddit, day, year * 12 + month - 1 AS release_index,
       make_date(year, month, day) AS release_date
FROM releases
