-- The members of each community's audience, without bots, and the audience's size.
SELECT *, count(*) OVER (PARTITION BY subreddit) AS n_authors
FROM (SELECT subreddit, author FROM forum_comments
      WHERE subreddit IS NOT NULL AND author <> '[deleted]'
      GROUP BY subreddit, author QUALIFY count(*) OVER (PARTITION BY author) <= 50)
