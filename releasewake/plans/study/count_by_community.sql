-- Each community's number of posts in its release month.
SELECT subreddit, count(num_comments) AS release_total_comments
FROM ({{join_release_month}}) GROUP BY subreddit
