-- The observed cells of both period by community tables.
SELECT baseline, subreddit, unnest(['before', 'after']) AS period,
       unnest([earlier, release_total]) AS observed
FROM (SELECT *, unnest(['pooled', 'own']) AS baseline, unnest([pooled_total, own_total]) AS earlier
      FROM ({{baseline_comment_totals}}))
WHERE earlier >= 0 AND release_total >= 0 AND earlier + release_total > 0
