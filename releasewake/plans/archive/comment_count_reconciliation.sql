-- Each post's comment counter against the comments really archived.
WITH posts AS (
    SELECT id AS post_id, max(num_comments) AS declared, true AS archived
    FROM forum_submissions WHERE id IS NOT NULL GROUP BY id),
threads AS (
    SELECT substr(link_id, 4) AS post_id, count(DISTINCT id) AS n
    FROM forum_comments WHERE id IS NOT NULL AND starts_with(link_id, 't3_') GROUP BY ALL)
SELECT post_id, declared, coalesce(n, 0) AS found,
       CASE WHEN archived IS NULL THEN 'no_post' WHEN declared IS NULL THEN 'undeclared'
            WHEN found = declared THEN 'match' WHEN found < declared THEN 'fewer'
            ELSE 'more' END AS status
FROM posts FULL JOIN threads USING (post_id)
