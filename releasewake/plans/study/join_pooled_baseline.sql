-- The posts of each community's pooled baseline, with how often each counts.
SELECT posts.*, weight
FROM ({{filter_before}}) posts
JOIN (SELECT previous_year, previous_month, count(*) AS weight
      FROM ({{release_calendar}}) GROUP BY ALL)
  ON year = previous_year AND month = previous_month
