WITH rates AS (
    SELECT system, school, subgroup, subject, valid_tests, pct_prof_adv::DECIMAL(9, 1) AS rate,
           pct_prof_adv_prior::DECIMAL(9, 1) AS earlier
    FROM modeling_accountability_file
), products AS (
    SELECT system, school, subgroup, g.valid_tests >= 30 AS has_targets,
           round(g.earlier * a.earlier * 0.01, 1) AS earlier,
           round(g.rate * a.rate * 0.01, 1) AS rate
    FROM (SELECT * FROM rates WHERE subject = 'Graduation Rate') g
    FULL JOIN (SELECT * FROM rates WHERE subject = 'ACT Composite') a
    USING (system, school, subgroup)
)
SELECT system, school, subgroup, grade_grad, grade_grad_target, earlier::DOUBLE AS act_grad_prior,
       rate::DOUBLE AS act_grad,
       CASE WHEN has_targets THEN round(earlier * 0.9375 + 6.25, 1)::DOUBLE END AS amo_target,
       CASE WHEN has_targets THEN round(earlier * 0.875 + 12.5, 1)::DOUBLE END AS amo_target_4,
       'ABCDF'[1 + (rate < 50)::INT + (rate < 40)::INT + (rate < 30)::INT + (rate < 25)::INT]
           AS grade_ready_grad,
       CASE WHEN act_grad >= amo_target_4 THEN 'A' WHEN act_grad >= amo_target THEN 'B'
            ELSE 'FDC'[2 + sign(rate - earlier)] END AS grade_ready_grad_target
FROM products
LEFT JOIN modeling_grad_grades USING (system, school, subgroup)
