-- Distinct posts and comments per community and month, after streaming both archives.
SELECT subreddit, year, month, count(DISTINCT id) FILTER (source = 'submissions') AS n_posts,
       count(DISTINCT id) FILTER (source = 'comments') AS n_comments
FROM ({{archive_rows}})
WHERE id IS NOT NULL AND subreddit IS NOT NULL AND month_index IS NOT NULL
GROUP BY ALL
