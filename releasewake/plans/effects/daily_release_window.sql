-- Activity day by day around each exact release date.
WITH days AS (
    SELECT subreddit, day_offset, release_date + day_offset AS activity_date
    FROM (SELECT *, unnest(range(-30, 30))::INT AS day_offset FROM ({{release_months}}))),
events AS (
    SELECT subreddit, utc_date AS activity_date, author, true AS is_post
    FROM ({{timed_submissions}})
    UNION ALL SELECT subreddit, utc_date, author, false FROM ({{timed_comments}}))
SELECT subreddit, day_offset, activity_date, count(*) FILTER (is_post) AS n_posts,
       count(*) FILTER (NOT is_post) AS n_comments,
       count(DISTINCT nullif(author, '[deleted]')) AS n_authors,
       (sum(count(is_post)) OVER (PARTITION BY subreddit ORDER BY day_offset))::BIGINT running_rows
FROM days LEFT JOIN events USING (subreddit, activity_date)
GROUP BY subreddit, day_offset, activity_date
