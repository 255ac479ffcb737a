-- Typical activity from a year before a release to a year after it.
WITH months AS (
    SELECT source, subreddit, month_index, count(*) AS n FROM ({{archive_rows}}) GROUP BY ALL),
spans AS (
    SELECT source, min(month_index) AS low, max(month_index) AS high FROM months GROUP BY ALL),
points AS (
    SELECT source, unnest(range(-12, 13))::INT AS month_offset
    FROM (VALUES ('submissions'), ('comments')) sources(source)),
observed AS (
    SELECT source, month_offset, coalesce(n, 0) AS value
    FROM (SELECT *, release_index + month_offset AS month_index
          FROM points JOIN spans USING (source)
          JOIN ({{release_months}}) ON release_index + month_offset BETWEEN low AND high)
    LEFT JOIN months USING (source, subreddit, month_index))
SELECT source, month_offset, count(value) AS n_communities, count(*) FILTER (value > 0) AS n_active,
       coalesce(sum(value), 0)::BIGINT AS total_rows, avg(value) AS mean_rows,
       median(value::DOUBLE) AS median_rows
FROM points LEFT JOIN observed USING (source, month_offset)
GROUP BY ALL
