-- The name and type of each archive column.
SELECT 'submissions' AS source, column_name, column_type FROM (DESCRIBE forum_submissions)
UNION ALL SELECT 'comments', column_name, column_type FROM (DESCRIBE forum_comments)
