WITH totals AS (
    SELECT year, system, school, subgroup, pool, sum(valid_tests)::BIGINT AS n,
           sum(n_success)::BIGINT AS n_success
    FROM preview_subject_counts
    WHERE pool IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, floor(1000 * n_success / nullif(n, 0) + 0.5) / 10 AS rate, rate / 100 AS p FROM totals
)
SELECT year, system, school, subgroup, pool, n AS valid_tests, n_success, rate AS pct_on_mastered,
       CASE WHEN p BETWEEN 0 AND 1 THEN
           round(100 * (p + 1.9208 / n + 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n))
                 / (1 + 3.8416 / n) + 1e-12, 1) END AS upper_bound_ci
FROM rates
