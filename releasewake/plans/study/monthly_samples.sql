-- The four samples of monthly counts behind each community's rank tests.
SELECT subreddit, source, period,
       coalesce(list(n_rows ORDER BY n_rows) FILTER (n_rows > 0), []) AS counts
FROM (SELECT *, unnest(['before', 'after']) AS period
      FROM (SELECT DISTINCT subreddit, unnest(['submissions', 'comments']) AS source FROM releases))
LEFT JOIN ({{monthly_activity}}) USING (subreddit, source, period)
GROUP BY ALL
