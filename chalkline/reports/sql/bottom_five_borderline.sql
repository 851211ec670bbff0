WITH schools AS (
    SELECT *, valid_tests AS n, pct_on_mastered / 100 AS p,
           max(pct_on_mastered) FILTER (bottom_five = 1) OVER (PARTITION BY pool) AS cut_rate,
           CASE WHEN p <= 1 THEN 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n) END AS margin
    FROM preview_bottom_five
    WHERE designation_ineligible = 0
)
SELECT system, school, pool, valid_tests, pct_on_mastered, cut_rate, bottom_five,
       round(100 * (p + 1.9208 / n - margin) / (1 + 3.8416 / n) + 1e-12, 1) AS lower_bound_ci,
       round(100 * (p + 1.9208 / n + margin) / (1 + 3.8416 / n) + 1e-12, 1) AS upper_bound_ci
FROM schools
WHERE cut_rate BETWEEN lower_bound_ci AND upper_bound_ci
