-- Whether the before/after split of comment volume differs between communities.
SELECT baseline, statistic, dof, p_value, coalesce(n_columns, 0) AS n_communities,
       (SELECT count(DISTINCT subreddit) FROM releases) - coalesce(n_columns, 0) AS n_dropped
FROM (VALUES ('pooled'), ('own')) baselines(baseline)
LEFT JOIN ({{chi_square_test}}) USING (baseline)
