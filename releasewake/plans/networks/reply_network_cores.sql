-- The core of regulars in each community's reply network, before and after its release.
WITH RECURSIVE known AS (SELECT * FROM ({{comments_by_period}}) WHERE author <> '[deleted]'),
arcs AS (
    SELECT DISTINCT subreddit, period, unnest([a.author, b.author]) AS src,
           unnest([b.author, a.author]) AS dst
    FROM known a JOIN known b USING (subreddit, period)
    WHERE a.parent_id = 't1_' || b.id AND a.author <> b.author),
peeled(subreddit, period, src, dst, is_core) AS (
    SELECT *, false FROM arcs
    UNION ALL
    SELECT subreddit, period, src, dst, bool_and(stays) OVER (PARTITION BY subreddit, period)
    FROM (SELECT *, least(count(*) OVER (PARTITION BY subreddit, period, src),
                          count(*) OVER (PARTITION BY subreddit, period, dst)) >= 3 AS stays
          FROM peeled WHERE NOT is_core)
    QUALIFY stays)
SELECT subreddit, period, count(DISTINCT src) AS n_authors, count(*) // 2 AS n_ties,
       count(DISTINCT src) FILTER (is_core) AS core_authors,
       count(*) FILTER (is_core) // 2 AS core_ties
FROM arcs LEFT JOIN (FROM peeled WHERE is_core) USING (subreddit, period, src, dst)
GROUP BY subreddit, period
