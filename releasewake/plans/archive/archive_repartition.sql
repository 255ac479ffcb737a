-- The folders of both archives after refiling them by creation time.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(created_utc, '[0-9]{1,10}')
                   THEN epoch_ms(TRY_CAST(created_utc AS BIGINT) * 1000) END AS created
    FROM (SELECT 'submissions' AS source, created_utc, year, month FROM forum_submissions
          UNION ALL SELECT 'comments', created_utc, year, month FROM forum_comments)),
filed AS (
    SELECT *, coalesce(year(created), if(month IS NULL, NULL, year), -1)::INT AS new_year,
           coalesce(month(created), if(year IS NULL, NULL, month), -1)::INT AS new_month
    FROM dated)
SELECT source, new_year AS year, new_month AS month, count(*) AS n_rows,
       count(*) FILTER (filed.year IS DISTINCT FROM new_year
                        OR filed.month IS DISTINCT FROM new_month) AS n_moved,
       count(*) FILTER (created IS NULL) AS n_untimed
FROM filed GROUP BY source, new_year, new_month
