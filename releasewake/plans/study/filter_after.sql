-- Tracked communities' posts from their release month on.
SELECT id, subreddit, year, month, num_comments
FROM ({{submissions_by_period}}) WHERE period = 'after'
