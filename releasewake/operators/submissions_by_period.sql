-- The filed posts of tracked communities, with their period.
SELECT s.*, if(year * 12 + month - 1 < release_index, 'before', 'after') AS period,
       year * 12 + month - 1 - release_index AS month_offset, day, release_date
FROM forum_submissions s JOIN ({{release_months}}) USING (subreddit)
WHERE year + month IS NOT NULL
