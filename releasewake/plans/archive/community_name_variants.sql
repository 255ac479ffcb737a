-- The activity that exact name matching loses.
WITH spellings AS (
    SELECT subreddit AS name, count(*) FILTER (source = 'submissions') AS n_posts,
           count(*) FILTER (source = 'comments') AS n_comments,
           bool_or(source = 'releases') AS tracked,
           translate(trim(subreddit, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT subreddit, source FROM ({{archive_rows}})
          UNION ALL SELECT subreddit, 'releases' FROM releases)
    GROUP BY subreddit)
SELECT t.name AS subreddit, v.name AS variant, v.n_posts, v.n_comments,
       t.n_posts + t.n_comments AS n_exact
FROM spellings t JOIN spellings v USING (folded)
WHERE t.tracked AND t.name <> v.name AND v.n_posts + v.n_comments > 0
