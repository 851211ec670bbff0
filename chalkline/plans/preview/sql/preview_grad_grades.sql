WITH latest AS (
    SELECT system, school, subgroup, n_students AS n, rate, rate / 100 AS p,
           coalesce(n_students >= 30, true) AS is_graded
    FROM standardized_reports
    WHERE measure_name = 'graduation' AND year = 2017
), earlier AS (
    SELECT system, school, subgroup, CASE WHEN n_students >= 30 THEN rate END AS grad_rate_prior,
           round(amo_target::DECIMAL(18, 9), 1)::DOUBLE AS amo_target,
           round(amo_target_double::DECIMAL(18, 9), 1)::DOUBLE AS amo_target_4
    FROM standardized_reports
    WHERE measure_name = 'graduation' AND year = 2016
)
SELECT system, school, subgroup, grad_rate_prior, rate AS grad_rate,
       CASE WHEN n >= 30 AND p BETWEEN 0 AND 1 THEN
           round(100 * (p + 1.9208 / n + 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n))
                 / (1 + 3.8416 / n) + 1e-12, 1) END AS upper_bound_ci,
       amo_target, amo_target_4,
       CASE WHEN is_graded THEN
           'ABCDF'[1 + (rate < 95)::INT + (rate < 90)::INT + (rate < 80)::INT + (rate < 67)::INT]
       END AS grade_grad_abs,
       CASE WHEN NOT is_graded THEN NULL WHEN rate >= amo_target_4 THEN 'A'
            WHEN rate > amo_target THEN 'B' WHEN upper_bound_ci >= amo_target THEN 'C'
            WHEN upper_bound_ci > grad_rate_prior THEN 'D'
            WHEN upper_bound_ci <= grad_rate_prior THEN 'F' END AS grade_grad_target,
       CASE WHEN grade_grad_abs || grade_grad_target IS NOT NULL
            THEN least(grade_grad_abs, grade_grad_target) END AS grade_grad
FROM latest
LEFT JOIN earlier USING (system, school, subgroup)
