-- Every comment's depth and top ancestor, and whether its chain still reaches a post.
SELECT id, CASE WHEN len(ancestors) = 0 THEN id ELSE ancestors[1] END AS top_id,
       len(ancestors)::INT AS depth,
       CASE WHEN ancestors IS NULL THEN 'cycle'
            WHEN starts_with(top_link, 't3_') THEN 'rooted' ELSE 'broken' END AS status
FROM ({{reply_paths}})
