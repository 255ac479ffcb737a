-- The manifest of an extract of the two years around each release.
SELECT source, year, month, count(*) AS n_rows,
       count(*) FILTER (month_index < release_index) AS n_before,
       count(DISTINCT subreddit) AS n_communities
FROM ({{archive_rows}}) JOIN ({{release_months}}) USING (subreddit)
WHERE month_index - release_index BETWEEN -12 AND 11
GROUP BY ALL
