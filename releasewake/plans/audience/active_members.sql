-- Each month in which an author was active in a community, with their first and previous one.
SELECT *, min(month_index) OVER member AS first_index, lag(month_index) OVER member AS last_index
FROM (SELECT DISTINCT subreddit, author, year, month, month_index FROM ({{archive_rows}})
      WHERE subreddit IS NOT NULL AND month_index IS NOT NULL AND author <> '[deleted]')
WINDOW member AS (PARTITION BY subreddit, author ORDER BY month_index)
