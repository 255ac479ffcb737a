-- Whether the rank test also finds a rise a year before each release.
WITH observations AS (
    SELECT [subreddit, source] AS series,
           if(month_index < release_index - 12, 'before', 'after') AS period, count(*) AS value
    FROM ({{archive_rows}}) JOIN ({{release_months}}) USING (subreddit)
    WHERE month_index < release_index
    GROUP BY subreddit, source, month_index, release_index)
SELECT series[1] AS subreddit, series[2] AS source, * EXCLUDE (series)
FROM ({{rank_test}}) WHERE method IS NOT NULL
