-- The chi-square test on each table of cells(name, period, category, observed).
WITH periods AS (SELECT name, period, sum(observed) AS row_total FROM cells GROUP BY ALL),
categories AS (SELECT name, category, sum(observed) AS column_total FROM cells GROUP BY ALL),
shapes AS (
    SELECT name, CAST(sum(observed) AS BIGINT) AS n_observed, count(DISTINCT category) AS n_columns,
           (count(DISTINCT period) - 1) * (count(DISTINCT category) - 1) AS dof
    FROM cells GROUP BY ALL),
grid AS (
    SELECT shapes.*, coalesce(observed, 0) AS o, row_total * column_total / n_observed AS e
    FROM shapes JOIN periods USING (name) JOIN categories USING (name)
    LEFT JOIN cells USING (name, period, category)),
gamma_arguments AS (
    SELECT name, n_observed, n_columns, dof, dof / 2 AS a,
           CASE WHEN min(e) > 0 THEN
               if(dof = 0, 0, sum(pow(greatest(abs(o - e) - if(dof = 1, 0.5, 0), 0), 2) / e)) / 2
           END AS x
    FROM grid GROUP BY name, n_observed, n_columns, dof)
SELECT name, n_observed, n_columns, dof, 2 * x AS statistic, upper_tail AS p_value
FROM ({{upper_gamma}})
