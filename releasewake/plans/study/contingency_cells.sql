-- The period by community tables of comment totals, with expected counts.
SELECT *, (observed - expected) / sqrt(nullif(expected, 0)) AS residual
FROM ({{expected_frequencies}})
