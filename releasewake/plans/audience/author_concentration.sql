-- Whether a community's comments come from a few heavy users or from many people.
WITH volumes AS (
    SELECT subreddit, period, count(*) AS volume
    FROM ({{comments_by_period}}) WHERE author <> '[deleted]' GROUP BY subreddit, period, author),
spreads AS (
    SELECT subreddit, period, sum(abs(a.volume - b.volume)) AS spread
    FROM volumes a JOIN volumes b USING (subreddit, period) GROUP BY ALL)
SELECT subreddit, period, sum(volume)::BIGINT AS n_comments, count(*) AS n_authors,
       spread / (2 * n_authors * n_comments) AS gini,
       list_sum(list(volume ORDER BY volume DESC)[1:(count(*) + 9) // 10]) / n_comments
           AS top_decile_share
FROM volumes JOIN spreads USING (subreddit, period)
GROUP BY subreddit, period, spread
