-- Communities ranked by their growth in the release month.
WITH months AS (SELECT subreddit, month_index, count(*) AS n FROM ({{archive_rows}}) GROUP BY ALL),
site AS (SELECT month_index, sum(n) AS n FROM months GROUP BY ALL),
lifts AS (
    SELECT r.subreddit, coalesce(p.n, 0) AS previous_rows, coalesce(c.n, 0) AS release_rows,
           coalesce(c.n, 0) / p.n AS lift, coalesce(site_c.n, 0) / site_p.n AS site_lift
    FROM ({{release_months}}) r
    LEFT JOIN months p ON p.subreddit = r.subreddit AND p.month_index = release_index - 1
    LEFT JOIN months c ON c.subreddit = r.subreddit AND c.month_index = release_index
    LEFT JOIN site site_p ON site_p.month_index = release_index - 1
    LEFT JOIN site site_c ON site_c.month_index = release_index)
SELECT *, lift / nullif(site_lift, 0) AS adjusted_lift,
       CASE WHEN lift IS NOT NULL THEN rank() OVER (ORDER BY lift DESC) END AS lift_rank
FROM lifts
