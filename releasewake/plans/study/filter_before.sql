-- Tracked communities' posts from before their release month.
SELECT id, subreddit, year, month, num_comments
FROM ({{submissions_by_period}}) WHERE period = 'before'
