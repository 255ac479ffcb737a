-- The posts of the calendar month that has most releases.
SELECT * FROM ({{project_columns}})
JOIN (SELECT year, month FROM releases
      GROUP BY year, month ORDER BY count(DISTINCT subreddit) DESC, year, month LIMIT 1)
USING (year, month)
