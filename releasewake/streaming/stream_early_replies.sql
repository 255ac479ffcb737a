-- The comments that each post drew in its first hour, after streaming both archives.
SELECT DISTINCT p.id AS post_id, c.id AS comment_id, p.time AS post_time,
       c.time - p.time AS delay_seconds
FROM ({{timed_submissions}}) p JOIN ({{timed_comments}}) c ON c.link_id = 't3_' || p.id
WHERE c.id IS NOT NULL AND c.time - p.time BETWEEN 0 AND 3600
