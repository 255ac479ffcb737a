-- How completely every archive column is filled, year by year.
WITH cells AS (
    SELECT 'submissions' AS source, *
    FROM (SELECT year, COLUMNS(* EXCLUDE (year, month))::VARCHAR FROM forum_submissions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
    UNION ALL
    SELECT 'comments', *
    FROM (SELECT year, COLUMNS(* EXCLUDE (year, month))::VARCHAR FROM forum_comments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year)))))
SELECT source, coalesce(year, -1) AS year, column_name, count(*) AS n_rows,
       count(*) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value IN ('[deleted]', '[removed]')) AS n_erased,
       CAST(max(length(value)) FILTER (column_type = 'VARCHAR') AS INT) AS max_length
FROM cells JOIN ({{declared_columns}}) USING (source, column_name)
GROUP BY ALL
