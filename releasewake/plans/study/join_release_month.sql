-- The posts of each community's release month.
SELECT subreddit, year, month, id, num_comments, day, previous_month, previous_year
FROM forum_submissions JOIN ({{release_calendar}}) USING (subreddit, year, month)
