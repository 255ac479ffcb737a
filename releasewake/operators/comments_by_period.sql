-- The filed comments of tracked communities, with their period.
SELECT c.*, if(year * 12 + month - 1 < release_index, 'before', 'after') AS period
FROM forum_comments c JOIN ({{release_months}}) USING (subreddit)
WHERE year + month IS NOT NULL
