-- Two-sided shift tests for every community, with false discovery control.
WITH activity AS ({{monthly_activity}}),
observations AS (
    SELECT [subreddit, source, 'as is'] AS series, period, n_rows AS value FROM activity
    UNION ALL
    SELECT [subreddit, source, 'swapped'], if(period = 'before', 'after', 'before'), n_rows
    FROM activity),
two_sided AS (
    SELECT series[1] AS subreddit, series[2] AS source, least(2 * min(p_value), 1) AS p_value,
           max(u_statistic - n_before * n_after / 2) FILTER (series[3] = 'as is') AS excess
    FROM ({{rank_test}}) WHERE method IS NOT NULL GROUP BY ALL),
scaled AS (
    SELECT *, p_value * count(*) OVER (PARTITION BY source)
              / row_number() OVER (PARTITION BY source ORDER BY p_value) AS adjusted
    FROM two_sided)
SELECT subreddit, source,
       CASE WHEN excess < 0 THEN 'up' WHEN excess > 0 THEN 'down' ELSE 'none' END AS direction,
       p_value, min(adjusted) OVER (PARTITION BY source ORDER BY p_value DESC) AS q_value
FROM scaled
