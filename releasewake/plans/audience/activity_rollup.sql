-- Activity per community and month, with exact subtotals.
SELECT CASE grouping(subreddit, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'community' ELSE 'all' END AS level,
       subreddit, year, month, count(*) FILTER (source = 'submissions') AS n_posts,
       count(*) FILTER (source = 'comments') AS n_comments,
       coalesce(sum(score), 0)::BIGINT AS total_score,
       count(DISTINCT nullif(author, '[deleted]')) AS n_authors
FROM ({{archive_rows}})
WHERE subreddit IS NOT NULL AND month_index IS NOT NULL
GROUP BY ROLLUP (subreddit, year, month) HAVING count(*) > 0
