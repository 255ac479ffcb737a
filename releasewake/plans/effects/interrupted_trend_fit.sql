-- Each community's jump at release, separated from growth already under way.
WITH points AS (
    SELECT *, t >= 0 AS is_late, ln(1 + n) AS y FROM ({{covered_months}}) WHERE t >= -12),
lines AS (
    SELECT subreddit, is_late, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM points GROUP BY ALL)
SELECT subreddit, sum(n)::BIGINT AS n_comments, max(a) FILTER (NOT is_late) AS intercept,
       max(b) FILTER (NOT is_late) AS slope, max(a) FILTER (is_late) - intercept AS jump,
       max(b) FILTER (is_late) - slope AS slope_change, sqrt(avg(pow(y - a - b * t, 2))) AS rmse
FROM points JOIN lines USING (subreddit, is_late)
GROUP BY subreddit HAVING count(*) = 24 AND sum(n) > 0
