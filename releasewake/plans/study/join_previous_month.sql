-- The posts of each community's previous month.
SELECT s.subreddit, s.year, s.month, id, num_comments, day, previous_month, previous_year
FROM forum_submissions s JOIN ({{release_calendar}}) c
  ON s.subreddit = c.subreddit AND s.year = previous_year AND s.month = previous_month
