-- What becomes of every post when the delivery is merged into the archive.
SELECT id,
       CASE WHEN NOT bool_or(stored) OVER post THEN 'inserted'
            WHEN stored THEN 'kept' ELSE 'updated' END AS action,
       count(*) OVER post AS n_versions, retrieved_on, score, num_comments, subreddit, title
FROM (SELECT *, true AS stored FROM forum_submissions
      UNION ALL BY NAME SELECT *, false AS stored FROM ({{delivered_submissions}}))
WHERE id IS NOT NULL
WINDOW post AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, stored DESC, score DESC,
                           num_comments DESC, subreddit DESC, title DESC) = 1
