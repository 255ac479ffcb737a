-- Each community's comment total under the pooled baseline.
SELECT subreddit, pooled_total AS total FROM ({{baseline_comment_totals}})
