-- The post archive as it reads back after an export to gzip JSON Lines.
SELECT * FROM forum_submissions
