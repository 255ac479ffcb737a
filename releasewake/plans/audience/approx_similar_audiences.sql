-- The pairs of communities that have largely the same commenters.
WITH audiences AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS n_authors
    FROM forum_comments WHERE subreddit IS NOT NULL AND author <> '[deleted]'
    GROUP BY subreddit, author QUALIFY n_authors >= 10)
SELECT subreddit AS subreddit_a, neighbour AS subreddit_b, n_authors AS authors_a,
       n_neighbour_authors AS authors_b, jaccard AS similarity
FROM ({{audience_pairs}}) WHERE subreddit < neighbour AND jaccard >= 0.2::DOUBLE
