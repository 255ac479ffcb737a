-- Each community's before/after rank test, after streaming the comments.
SELECT subreddit, n_comments, n_before, n_after, u_statistic, p_value, method
FROM ({{mann_whitney_u}})
JOIN (SELECT subreddit, count(*) AS n_comments FROM ({{comments_by_period}}) GROUP BY ALL)
USING (subreddit)
WHERE source = 'comments'
