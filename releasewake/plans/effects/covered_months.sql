-- Each community's comments in the months near its release that the archive covers, zeros included.
SELECT subreddit, t, coalesce(n_rows, 0) AS n
FROM (SELECT subreddit, t, release_index + t AS month_index
      FROM (SELECT *, unnest(range(-13, 12)) AS t FROM ({{release_months}})))
LEFT JOIN ({{comment_months}}) USING (subreddit, month_index)
WHERE month_index BETWEEN (SELECT min(year * 12 + month - 1) FROM forum_comments)
                      AND (SELECT max(year * 12 + month - 1) FROM forum_comments)
