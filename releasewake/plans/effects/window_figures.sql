-- Every community's volumes and change of level in the windows around every release month.
SELECT subreddit, release_index,
       subreddit NOT IN (SELECT subreddit FROM releases UNION SELECT subreddit FROM titles) is_free,
       sum(if(month_index < release_index, n_rows, 0))::BIGINT AS early,
       sum(if(month_index < release_index, 0, n_rows))::BIGINT AS late,
       sum(if(month_index < release_index, -1, 1) * ln(1 + n_rows)) / 6 AS change
FROM ({{comment_months}})
JOIN (SELECT DISTINCT release_index FROM ({{release_months}}))
  ON month_index - release_index BETWEEN -6 AND 5
GROUP BY subreddit, release_index
