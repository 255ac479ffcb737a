-- Each community's strongest shift in activity and its distance from the release.
WITH months AS ({{comment_months}}),
dense AS (
    SELECT subreddit, n_months, month_index, coalesce(n_rows, 0) AS n
    FROM (SELECT subreddit, high - low + 1 AS n_months, unnest(range(low, high + 1)) AS month_index
          FROM (SELECT subreddit, min(month_index) AS low, max(month_index) AS high
                FROM months GROUP BY ALL))
    LEFT JOIN months USING (subreddit, month_index)
    WHERE n_months >= 12),
cuts AS (
    SELECT subreddit, n_months, cut, sum(rise)::BIGINT AS shift_score
    FROM (SELECT subreddit, a.n_months, sign(b.n - a.n) AS rise,
                 unnest(range(a.month_index + 1, b.month_index + 1)) AS cut
          FROM dense a JOIN dense b USING (subreddit))
    GROUP BY ALL)
SELECT subreddit, n_months, make_date(cut // 12, cut % 12 + 1, 1) AS change_month, shift_score,
       (cut - release_index)::INT AS months_from_release
FROM cuts LEFT JOIN ({{release_months}}) USING (subreddit)
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY abs(shift_score) DESC, cut) = 1
