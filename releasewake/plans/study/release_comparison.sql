-- Each community's activity in its release month and in the month before.
SELECT subreddit,
       count(num_comments) FILTER (period = 'after') AS release_total_comments,
       count(num_comments) FILTER (period = 'before') AS previous_total_comments,
       CAST(sum(num_comments) FILTER (period = 'after') AS BIGINT) AS release_comment_sum,
       CAST(sum(num_comments) FILTER (period = 'before') AS BIGINT) AS previous_comment_sum
FROM ({{release_window_posts}})
GROUP BY subreddit
HAVING count(DISTINCT period) = 2
