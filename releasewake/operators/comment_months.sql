-- Each community's comments per month that has any.
SELECT subreddit, year * 12 + month - 1 AS month_index, count(*) AS n_rows
FROM forum_comments
WHERE subreddit IS NOT NULL AND year + month IS NOT NULL
GROUP BY ALL
