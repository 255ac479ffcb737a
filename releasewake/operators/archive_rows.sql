-- The columns that both archives share, with each row's month as a running number.
SELECT *, year * 12 + month - 1 AS month_index
FROM (SELECT 'submissions' AS source, id, subreddit, author, score, year, month
      FROM forum_submissions
      UNION ALL SELECT 'comments', id, subreddit, author, score, year, month FROM forum_comments)
