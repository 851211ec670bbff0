WITH reports AS (
    SELECT system, school, subgroup, n_students AS n, rate, rate / 100 AS p,
           coalesce(n_students >= 30, true) AS is_graded
    FROM reported_rates
    WHERE measure_name = 'chronic_absence' AND year = 2017
)
SELECT system, school, subgroup, n AS n_students, pct_ca_prior, rate AS pct_ca,
       CASE WHEN n >= 30 AND p BETWEEN 0 AND 1 THEN
           round(100 * (p + 1.9208 / n - 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n))
                 / (1 + 3.8416 / n) + 1e-12, 1) END AS lower_bound_ci,
       amo_target, amo_target_4,
       CASE WHEN is_graded THEN 'ABCDF'[1 + CASE pool
           WHEN 'K8' THEN (rate > 6)::INT + (rate > 9)::INT + (rate > 13)::INT + (rate > 20)::INT
           WHEN 'HS' THEN (rate > 10)::INT + (rate > 14)::INT + (rate > 20)::INT + (rate > 30)::INT
       END] END AS grade_absenteeism_abs,
       CASE WHEN NOT is_graded THEN NULL WHEN rate <= amo_target_4 THEN 'A'
            WHEN rate < amo_target THEN 'B' WHEN lower_bound_ci <= amo_target THEN 'C'
            WHEN lower_bound_ci < pct_ca_prior THEN 'D'
            WHEN lower_bound_ci >= pct_ca_prior THEN 'F' END AS grade_absenteeism_reduction,
       CASE WHEN grade_absenteeism_abs || grade_absenteeism_reduction IS NOT NULL
            THEN least(grade_absenteeism_abs, grade_absenteeism_reduction) END AS grade_absenteeism
FROM reports
LEFT JOIN school_directory USING (system, school)
LEFT JOIN preview_absenteeism_targets USING (system, school, subgroup)
