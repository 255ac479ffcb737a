-- The month comparison, put together from separate counts of the two months.
SELECT subreddit, release_total_comments, previous_total_comments FROM ({{release_comparison}})
