-- How many posts get a comment and how fast, before and after each release.
WITH posts AS (
    SELECT subreddit, id, min(time) AS posted,
           if(min(utc_date) < date_trunc('month', release_date), 'before', 'after') AS period
    FROM ({{timed_submissions}}) JOIN ({{release_months}}) USING (subreddit)
    WHERE id IS NOT NULL GROUP BY subreddit, id, release_date),
waits AS (
    SELECT p.subreddit, period, min(time) - posted AS wait
    FROM posts p LEFT JOIN ({{timed_comments}}) ON link_id = 't3_' || p.id AND time >= posted
    GROUP BY p.subreddit, p.id, period, posted)
SELECT subreddit, period, count(*) AS n_posts, count(wait) AS n_answered,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY subreddit, period
