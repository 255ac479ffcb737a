-- Whether comments scored lower before each release than after.
WITH observations AS (
    SELECT subreddit AS series, period, score AS value
    FROM ({{comments_by_period}}) WHERE score IS NOT NULL)
SELECT subreddit, coalesce(n_before, 0) AS n_before, coalesce(n_after, 0) AS n_after, u_statistic,
       p_value, method, u_statistic / (n_before * n_after) AS effect
FROM (SELECT DISTINCT subreddit FROM releases) LEFT JOIN ({{rank_test}}) ON series = subreddit
