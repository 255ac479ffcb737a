-- Days of unusually many comments and their distance from the release.
WITH days AS (
    SELECT subreddit, utc_date AS activity_date, count(*) AS n_comments
    FROM ({{timed_comments}}) WHERE subreddit IS NOT NULL GROUP BY ALL),
busy AS (
    SELECT *, (SELECT coalesce(sum(n_comments), 0) FROM days e
               WHERE e.subreddit = d.subreddit
                 AND d.activity_date - e.activity_date BETWEEN 1 AND 28) / 28 AS baseline
    FROM days d WHERE n_comments >= 10)
SELECT busy.*, (activity_date - release_date)::INT AS days_from_release
FROM busy LEFT JOIN ({{release_months}}) USING (subreddit)
WHERE n_comments > 4 * baseline
