-- The five most commented posts of each release month.
WITH posts AS (
    SELECT * FROM ({{submissions_by_period}})
    WHERE month_offset = 0 AND id IS NOT NULL AND num_comments IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, id ORDER BY num_comments DESC, score DESC, title DESC) = 1)
SELECT subreddit, (row_number() OVER (community ORDER BY num_comments DESC, id))::INT AS position,
       id, title, score, num_comments,
       CASE WHEN sum(num_comments) OVER community > 0
            THEN num_comments / sum(num_comments) OVER community END AS share
FROM posts WINDOW community AS (PARTITION BY subreddit)
QUALIFY position <= 5
