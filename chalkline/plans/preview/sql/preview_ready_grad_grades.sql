WITH latest AS (
    SELECT system, school, subgroup, rate
    FROM standardized_reports
    WHERE measure_name = 'ready_graduate' AND year = 2017
), earlier AS (
    SELECT system, school, subgroup, CASE WHEN eligible = 1 THEN rate END AS act_grad_prior,
           amo_target, amo_target_double AS amo_target_4
    FROM standardized_reports
    WHERE measure_name = 'ready_graduate' AND year = 2016
)
SELECT system, school, subgroup, act_grad_prior, rate AS act_grad, amo_target, amo_target_4,
       'ABCDF'[1 + (rate < 40)::INT + (rate < 30)::INT + (rate < 25)::INT + (rate < 16)::INT]
           AS grade_ready_grad_abs,
       CASE WHEN rate >= amo_target_4 THEN 'A' WHEN rate >= amo_target THEN 'B'
            ELSE 'FDC'[2 + sign(rate - act_grad_prior)] END AS grade_ready_grad_target,
       CASE WHEN grade_ready_grad_abs || grade_ready_grad_target IS NOT NULL
            THEN least(grade_ready_grad_abs, grade_ready_grad_target) END AS grade_ready_grad
FROM latest
LEFT JOIN earlier USING (system, school, subgroup)
