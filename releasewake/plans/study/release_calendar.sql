-- Each community's release date and the month that it is compared with.
SELECT DISTINCT subreddit, year, month, day,
       CASE WHEN day > 10 THEN -1 WHEN month = 1 THEN 12 ELSE month - 1 END AS previous_month,
       CASE WHEN day > 10 THEN -1 WHEN month = 1 THEN year - 1 ELSE year END AS previous_year
FROM releases
