-- The chi-square test of each table that has cells.
WITH cells AS (
    SELECT baseline AS name, period, subreddit AS category, observed FROM ({{contingency_table}}))
SELECT name AS baseline, * EXCLUDE (name) FROM ({{pearson_test}})
