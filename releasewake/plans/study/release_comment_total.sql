-- Each community's comment total in its release month.
SELECT subreddit, release_total AS total FROM ({{baseline_comment_totals}})
