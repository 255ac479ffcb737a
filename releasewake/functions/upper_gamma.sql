-- Adds to the rows of gamma_arguments the regularized upper incomplete gamma function Q(a, x), for
-- a a multiple of 1/2: a finite sum, plus erfc(sqrt(x)) by numerical integration if a is not whole.
SELECT *, CASE WHEN x = 0 THEN 1.0 WHEN x > 0 THEN
    coalesce(list_sum([exp((a - j) * ln(x) - x - lgamma(a - j + 1))
                       FOR j IN range(1, CAST(floor(a) AS BIGINT) + 1)]), 0)
    + CASE WHEN a = floor(a) THEN 0
           WHEN x < 1 THEN 1 - list_sum([exp((j + 0.5) * ln(x) - x - lgamma(j + 1.5))
                                         FOR j IN range(40)])
           ELSE list_avg([exp(-x / pow(sin((j + 0.5) * pi() / 2000), 2)) FOR j IN range(1000)]) END
    END AS upper_tail
FROM gamma_arguments
