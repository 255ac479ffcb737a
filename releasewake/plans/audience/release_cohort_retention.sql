-- Whether people who join around a release stay as long as those who joined before it.
WITH visits AS (
    SELECT first_index - release_index AS cohort_offset, month_index - first_index AS age,
           unnest(range(13))::INT AS months_since
    FROM ({{active_members}}) JOIN ({{release_months}}) USING (subreddit))
SELECT cohort_offset, months_since, count(*) FILTER (age = 0) AS cohort_size,
       count(*) FILTER (age = months_since) AS n_active, n_active / cohort_size AS retention
FROM visits WHERE cohort_offset BETWEEN -6 AND 5
GROUP BY cohort_offset, months_since
