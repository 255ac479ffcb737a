-- Monthly comment counts after a late delivery.
WITH added AS (
    SELECT DISTINCT doc ->> '$.id' AS id, doc ->> '$.subreddit' AS subreddit, year, month
    FROM ({{delivered_objects}})
    WHERE source = 'comments'
      AND json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.subreddit') = 'VARCHAR')
SELECT subreddit, year, month, count(*) FILTER (stored) AS n_stored,
       count(*) FILTER (NOT stored) AS n_added, count(*) AS n_total
FROM (SELECT subreddit, year, month, true AS stored FROM forum_comments
      UNION ALL SELECT subreddit, year, month, false FROM added ANTI JOIN forum_comments USING (id))
WHERE subreddit IS NOT NULL AND year + month IS NOT NULL
GROUP BY ALL
