-- The posts of each community's release month and previous month.
SELECT id, subreddit, year, month, period, release_date, author, title, score, num_comments
FROM ({{submissions_by_period}})
WHERE month_offset = 0 OR month_offset = -1 AND day <= 10
