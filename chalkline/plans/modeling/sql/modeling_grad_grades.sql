SELECT system, school, subgroup, valid_tests AS grad_cohort, pct_prof_adv AS grad_rate,
       CASE WHEN grad_cohort >= 30 THEN
           'ABCDF'[1 + (grad_rate < 95)::INT + (grad_rate < 90)::INT + (grad_rate < 80)::INT
                     + (grad_rate < 67)::INT] END AS grade_grad,
       CASE WHEN grad_cohort < 30 THEN NULL WHEN grad_rate >= amo_target_4 THEN 'A'
            WHEN grad_rate > amo_target THEN 'B' WHEN upper_bound_ci >= amo_target THEN 'C'
            WHEN upper_bound_ci > pct_prof_adv_prior THEN 'D'
            WHEN upper_bound_ci <= pct_prof_adv_prior THEN 'F' END AS grade_grad_target
FROM modeling_accountability_file
WHERE subject = 'Graduation Rate'
