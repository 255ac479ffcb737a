-- The rank test of each monthly series that has activity.
WITH observations AS (
    SELECT [subreddit, source] AS series, period, n_rows AS value FROM ({{monthly_activity}}))
SELECT series[1] AS subreddit, series[2] AS source, * EXCLUDE (series) FROM ({{rank_test}})
