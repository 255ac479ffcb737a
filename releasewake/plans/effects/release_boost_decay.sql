-- The peak and half-life of each release's boost in comments.
WITH months AS (SELECT * FROM ({{covered_months}}) WHERE t >= -6),
peaks AS (
    SELECT subreddit, avg(n) FILTER (t < 0) AS baseline, max(n) FILTER (t >= 0) AS peak_comments,
           first(t ORDER BY n DESC, t) FILTER (t >= 0) AS peak_offset
    FROM months GROUP BY subreddit HAVING count(*) = 18)
SELECT *, (SELECT min(t) FROM months m
           WHERE m.subreddit = peaks.subreddit AND t > peak_offset AND peak_comments > baseline
             AND n - baseline <= (peak_comments - baseline) / 2) - peak_offset AS half_life_months
FROM peaks
