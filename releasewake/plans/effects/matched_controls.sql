-- Each tracked community beside the untracked one that was closest in size.
WITH figures AS (SELECT * FROM ({{window_figures}}) WHERE early > 0)
SELECT own.subreddit, own.early AS own_early, own.late AS own_late, other.subreddit AS control,
       other.early AS control_early, other.late AS control_late
FROM (FROM figures SEMI JOIN ({{release_months}}) USING (subreddit, release_index)) own
LEFT JOIN figures other ON other.is_free AND other.release_index = own.release_index
QUALIFY row_number() OVER (
    PARTITION BY own.subreddit ORDER BY abs(other.early - own.early), other.subreddit) = 1
