-- The data behind the before/after bar charts.
WITH comparison AS ({{release_comparison}})
SELECT subreddit, 'Before Release' AS label, previous_total_comments AS value FROM comparison
UNION ALL SELECT subreddit, 'After Release', release_total_comments FROM comparison
