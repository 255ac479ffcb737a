-- The groups of communities that shared commenters chain together.
WITH RECURSIVE audiences AS ({{human_audiences}}),
links AS (SELECT * FROM ({{audience_pairs}}) WHERE n_shared >= 3 AND jaccard >= 0.1::DOUBLE),
reached(subreddit, n_authors, other) AS (
    SELECT subreddit, n_authors, subreddit FROM audiences
    UNION
    SELECT r.subreddit, r.n_authors, neighbour FROM reached r JOIN links ON other = links.subreddit)
SELECT subreddit, n_authors, min(other) AS group_name, count(*) AS group_size
FROM reached GROUP BY ALL
