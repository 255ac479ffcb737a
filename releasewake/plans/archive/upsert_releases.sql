-- What changes when the release list is refreshed from the fetched documents.
WITH merged AS (
    SELECT subreddit, release_date AS old_date, fetched, coalesce(fetched, release_date) AS date
    FROM ({{release_months}})
    FULL JOIN (SELECT subreddit, make_date(year, month, day) AS fetched
               FROM ({{release_metadata}}) WHERE year IS NOT NULL) USING (subreddit))
SELECT subreddit, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       old_date,
       CASE WHEN old_date IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
            WHEN fetched = old_date THEN 'confirmed' ELSE 'updated' END AS action
FROM merged
