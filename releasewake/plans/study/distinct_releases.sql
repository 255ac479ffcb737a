-- The release list without its repeated rows.
SELECT DISTINCT subreddit, year, month, day FROM releases
