-- Whether release months are busier than the months before, over all communities.
WITH differences AS (
    SELECT source, count(*) FILTER (month_index = release_index)
                   - count(*) FILTER (month_index = release_index - 1) AS d
    FROM (SELECT *, unnest(['submissions', 'comments']) AS source
          FROM ({{release_months}}) WHERE day <= 10)
    LEFT JOIN ({{archive_rows}}) USING (subreddit, source)
    GROUP BY subreddit, source),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY source, d = 0 ORDER BY abs(d))
              + (count(*) OVER (PARTITION BY source, abs(d)) - 1) / 2 AS mean_rank
    FROM differences),
gamma_arguments AS (
    SELECT source, count(*) FILTER (d > 0) AS n_up, count(*) FILTER (d < 0) AS n_down,
           count(*) FILTER (d = 0) AS n_equal,
           coalesce(sum(mean_rank) FILTER (d > 0), 0) AS w_statistic,
           sum(sign(d) * mean_rank) / sqrt(sum(mean_rank * mean_rank) FILTER (d <> 0)) AS z,
           0.5::DOUBLE AS a, z * z / 2 AS x
    FROM (VALUES ('submissions'), ('comments')) sources(source) LEFT JOIN ranked USING (source)
    GROUP BY source)
SELECT source, n_up, n_down, n_equal, w_statistic, z,
       if(z > 0, upper_tail / 2, 1 - upper_tail / 2) AS p_value
FROM ({{upper_gamma}})
