-- Each release month's growth relative to the same season a year earlier.
SELECT subreddit, max(n) FILTER (t = -13) AS last_previous_comments,
       max(n) FILTER (t = -12) AS last_release_comments,
       max(n) FILTER (t = -1) AS previous_comments, max(n) FILTER (t = 0) AS release_comments,
       (release_comments + 1) * (last_previous_comments + 1)
       / ((previous_comments + 1) * (last_release_comments + 1)) AS seasonal_lift
FROM ({{covered_months}}) WHERE t <= 0
GROUP BY subreddit HAVING count(*) = 14
