-- The posts of the community that has most of them.
SELECT * FROM ({{project_columns}})
WHERE subreddit = (SELECT subreddit FROM forum_submissions WHERE subreddit IS NOT NULL
                   GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 1)
