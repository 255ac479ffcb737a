-- The month comparison, after streaming the posts.
SELECT subreddit, count(num_comments) FILTER (period = 'after') AS release_total_comments,
       count(num_comments) FILTER (period = 'before') AS previous_total_comments,
       count(DISTINCT period) = 2 AS comparable
FROM ({{release_window_posts}}) WHERE day(release_date) <= 10
GROUP BY subreddit
