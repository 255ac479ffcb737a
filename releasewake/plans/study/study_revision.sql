-- How every figure of the study moves when the records of a late delivery are added.
WITH missed_submissions AS (
    SELECT * FROM ({{delivered_submissions}}) ANTI JOIN forum_submissions USING (id)
    WHERE id IS NOT NULL),
missed_comments AS (
    SELECT * FROM ({{delivered_comments}}) ANTI JOIN forum_comments USING (id)
    WHERE id IS NOT NULL),
all_submissions AS (FROM forum_submissions UNION ALL BY NAME FROM missed_submissions),
all_comments AS (FROM forum_comments UNION ALL BY NAME FROM missed_comments),
added AS (
    SELECT subreddit, count(*) AS n_added
    FROM (SELECT subreddit, year, month FROM missed_submissions
          UNION ALL SELECT subreddit, year, month FROM missed_comments)
    WHERE {{in_study_scope}} GROUP BY subreddit)
SELECT subreddit, measure, earlier.value AS old_value, later.value AS new_value,
       coalesce(n_added, 0) AS n_added
FROM ({{study_measures}}) earlier
JOIN (WITH forum_submissions AS (FROM all_submissions), forum_comments AS (FROM all_comments)
      FROM ({{study_measures}})) later USING (subreddit, measure)
LEFT JOIN added USING (subreddit)
