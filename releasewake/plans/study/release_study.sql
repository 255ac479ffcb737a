-- The whole study, from extracting the subset to one summary row per community.
WITH kept_submissions AS (SELECT * FROM forum_submissions WHERE {{in_study_scope}}),
kept_comments AS (SELECT * FROM forum_comments WHERE {{in_study_scope}})
SELECT * FROM (
    WITH releases AS (
        SELECT subreddit, year, month, day FROM ({{release_metadata}}) WHERE year IS NOT NULL),
    forum_submissions AS (FROM kept_submissions),
    forum_comments AS (FROM kept_comments),
    shifts AS ({{activity_shift_report}})
    SELECT r.subreddit, release_date, release_total_comments, previous_total_comments,
           s.u_statistic AS submissions_u, s.p_value AS submissions_p,
           c.u_statistic AS comments_u, c.p_value AS comments_p, pooled_total, release_total,
           chi.statistic AS chi_statistic, chi.dof AS chi_dof, chi.p_value AS chi_p
    FROM ({{release_months}}) r
    LEFT JOIN ({{release_comparison}}) USING (subreddit)
    JOIN ({{baseline_comment_totals}}) USING (subreddit)
    JOIN shifts s ON s.subreddit = r.subreddit AND s.source = 'submissions'
    JOIN shifts c ON c.subreddit = r.subreddit AND c.source = 'comments'
    JOIN ({{independence_report}}) chi ON baseline = 'pooled')
