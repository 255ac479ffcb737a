-- Whether each community's growth comes from new people.
SELECT *, (sum(n_new) OVER (PARTITION BY subreddit ORDER BY year, month))::BIGINT AS n_ever
FROM (SELECT subreddit, year, month, count(*) AS n_authors,
             count(*) FILTER (last_index IS NULL) AS n_new,
             count(*) FILTER (last_index = month_index - 1) AS n_continuing,
             count(*) FILTER (last_index < month_index - 1) AS n_returning
      FROM ({{active_members}}) GROUP BY ALL)
