-- The cells of both tables with the counts expected under independence.
SELECT *, sum(observed) OVER (PARTITION BY baseline, period)
          * sum(observed) OVER (PARTITION BY baseline, subreddit)
          / sum(observed) OVER (PARTITION BY baseline) AS expected
FROM ({{contingency_table}})
