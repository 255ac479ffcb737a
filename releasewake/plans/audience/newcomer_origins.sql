-- The communities that each release's newcomers came from.
WITH visits AS (
    SELECT subreddit, author, time FROM ({{timed_comments}})
    WHERE subreddit IS NOT NULL AND author <> '[deleted]'),
arrivals AS (
    SELECT subreddit, author, min(time) AS arrived
    FROM visits JOIN ({{release_months}}) USING (subreddit)
    GROUP BY subreddit, author, release_date
    HAVING min(time) - epoch(release_date) BETWEEN 0 AND 90 * 86400 - 1),
origins AS (
    SELECT subreddit,
           coalesce((SELECT v.subreddit FROM visits v WHERE v.author = a.author AND time < arrived
                     ORDER BY time DESC, v.subreddit LIMIT 1), '(none)') AS origin
    FROM arrivals a)
SELECT subreddit, origin, count(*) AS n_authors,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM origins GROUP BY subreddit, origin
