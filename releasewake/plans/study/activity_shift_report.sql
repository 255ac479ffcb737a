-- Whether each community's monthly activity was lower before its release than after.
SELECT subreddit, source, coalesce(n_before, 0) AS n_before, coalesce(n_after, 0) AS n_after,
       u_statistic, p_value, method
FROM (SELECT DISTINCT subreddit, unnest(['submissions', 'comments']) AS source FROM releases)
LEFT JOIN ({{mann_whitney_u}}) USING (subreddit, source)
