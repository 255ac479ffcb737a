-- Tracked communities' posts and comments per month, marked as before or after the release.
SELECT subreddit, source, year, month, if(month_index < release_index, 'before', 'after') AS period,
       count(*) AS n_rows
FROM ({{archive_rows}}) JOIN ({{release_months}}) USING (subreddit)
WHERE month_index IS NOT NULL
GROUP BY ALL
