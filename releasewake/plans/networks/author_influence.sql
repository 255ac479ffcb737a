-- Authors ranked by PageRank in the network of who replies to whom.
WITH RECURSIVE known AS (SELECT * FROM forum_comments WHERE author <> '[deleted]'),
edges AS MATERIALIZED (
    SELECT DISTINCT a.author AS src, b.author AS dst
    FROM known a JOIN known b ON a.parent_id = 't1_' || b.id AND a.author <> b.author),
nodes AS MATERIALIZED (
    SELECT author, count(*) FILTER (NOT is_out) AS in_degree,
           count(*) FILTER (is_out) AS out_degree, count(*) OVER () AS n
    FROM (SELECT unnest([src, dst]) AS author, unnest([true, false]) AS is_out FROM edges)
    GROUP BY author),
ranks(step, author, in_degree, out_degree, n, influence) AS (
    SELECT 0, *, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, author, in_degree, out_degree, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(out_degree = 0, influence, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT dst, sum(influence / out_degree) AS received
               FROM ranks JOIN edges ON src = author GROUP BY dst) ON dst = author
    WHERE step < 20)
SELECT author, in_degree, out_degree, influence FROM ranks WHERE step = 20
