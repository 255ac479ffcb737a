-- Each community's bursts of discussion, after streaming the comments.
SELECT subreddit, window_start, count(*) AS n_comments, max(score) AS top_score
FROM (SELECT subreddit, score, (time // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start
      FROM ({{timed_comments}}) WHERE subreddit IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 5
