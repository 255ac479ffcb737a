-- Every delivered line, with doc set where it is a complete JSON object.
SELECT *, NOT regexp_matches(line, '[^\s\pZ\x0b\x85]') AS is_blank,
       CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
FROM (SELECT 'submissions' AS source, * FROM submission_lines
      UNION ALL BY NAME SELECT 'comments' AS source, * FROM comment_lines)
