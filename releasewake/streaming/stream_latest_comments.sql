-- The newest version of every comment, after streaming all crawls.
SELECT id, retrieved_on, score, body, subreddit, author, count(*) OVER (PARTITION BY id) n_versions
FROM forum_comments WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, score DESC, body DESC,
                           subreddit DESC, author DESC) = 1
