-- Whether each community's mix of post flairs changed with its release.
WITH cells AS (
    SELECT subreddit AS name, period, link_flair_text AS category, count(*) AS observed
    FROM ({{submissions_by_period}}) WHERE link_flair_text IS NOT NULL
    GROUP BY subreddit, period, link_flair_text)
SELECT name AS subreddit, n_observed AS n_posts, n_columns AS n_flairs, dof, statistic, p_value
FROM ({{pearson_test}})
