-- The one-sided Mann-Whitney test on observations(series, period, value), by counting pairs. The
-- exact method counts the ways to pick the smaller sample's ranks, one ascending rank at a time.
WITH RECURSIVE
levels AS (SELECT series, period, value, count(*) AS n FROM observations GROUP BY ALL),
sizes AS (
    SELECT series, count(*) FILTER (period = 'before') AS n_before,
           count(*) FILTER (period = 'after') AS n_after, count(DISTINCT value) AS n_values,
           count(*) AS n
    FROM observations GROUP BY ALL),
ties AS (
    SELECT series, sum(pow(t, 3) - t) AS ties
    FROM (SELECT series, value, count(*) AS t FROM observations GROUP BY ALL) GROUP BY ALL),
wins AS (
    SELECT series, CAST(sum(b.n * a.n * (sign(b.value - a.value) + 1) / 2) AS DOUBLE) AS u_statistic
    FROM levels b JOIN levels a USING (series)
    WHERE b.period = 'before' AND a.period = 'after' GROUP BY ALL),
tests AS (
    SELECT *, least(n_before, n_after) AS m,
           CASE WHEN u_statistic IS NULL THEN NULL
                WHEN ties = 0 AND least(n_before, n_after) <= 8 THEN 'exact'
                ELSE 'asymptotic' END AS method
    FROM sizes JOIN ties USING (series) LEFT JOIN wins USING (series)),
picks(m, n, picked, top, u, ways) AS (
    SELECT DISTINCT m, n, 0, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM tests WHERE method = 'exact'
    UNION ALL
    SELECT m, n, picked + 1, beaten, u + beaten, sum(ways)
    FROM (SELECT *, unnest(range(top, n - m + 1)) AS beaten FROM picks WHERE picked < m)
    GROUP BY ALL),
gamma_arguments AS (
    SELECT *, 0.5::DOUBLE AS a, z * z / 2 AS x
    FROM (SELECT *, CASE WHEN n_values > 1 THEN (u_statistic - n_before * n_after / 2 + 0.5)
                         / sqrt(n_before * n_after / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
          FROM tests))
SELECT series, n_before, n_after, u_statistic,
       CASE WHEN method = 'exact'
            THEN (SELECT sum(ways) FILTER (u <= t.u_statistic) / sum(ways)
                  FROM picks p WHERE p.m = t.m AND p.n = t.n AND picked = t.m)
            WHEN method = 'asymptotic'
            THEN CASE WHEN n_values = 1 THEN 1
                      WHEN z < 0 THEN upper_tail / 2 ELSE 1 - upper_tail / 2 END END AS p_value,
       method
FROM ({{upper_gamma}}) t
