-- Every author's visits to each community, after streaming the comments.
WITH paused AS (
    SELECT subreddit, author, time,
           time - lag(time) OVER (PARTITION BY subreddit, author ORDER BY time) AS pause
    FROM ({{timed_comments}}) WHERE subreddit IS NOT NULL AND author <> '[deleted]')
SELECT subreddit, author, min(time) AS first_time, max(time) AS last_time, count(*) AS n_comments
FROM (SELECT *, sum(if(pause <= 1800, 0, 1))
                OVER (PARTITION BY subreddit, author ORDER BY time) AS visit FROM paused)
GROUP BY subreddit, author, visit
