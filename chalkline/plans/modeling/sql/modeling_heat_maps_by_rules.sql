-- The heat map under the standard rules, the legacy rules and the written model.
WITH letters AS (
    SELECT rule_set, system, school, subgroup, pool, designation_ineligible, grade_achievement,
           if(subgroup = 'All Students', grade_value_added, grade_growth) AS growth, grade_grad,
           grade_grad_target, grade_ready_grad_target, grade_absenteeism, grade_exit,
           grade_growth_standard,
           CASE WHEN rule_set <> 'written' THEN grade_ready_grad
                ELSE 'ABCDF'[1 + (act_grad < 50)::INT + (act_grad <= 35)::INT
                               + (act_grad <= 28)::INT
                               + (act_grad <= if(subgroup = 'All Students', 15, 16))::INT]
           END AS ready,
           CASE WHEN a.amo_target IS NOT NULL
                THEN pct_chronically_absent_prior::DECIMAL(18, 9) END AS baseline,
           CASE WHEN rule_set <> 'legacy' THEN grade_absenteeism_reduction
                WHEN enrolled < 30 THEN NULL
                WHEN pct_chronically_absent <= round(baseline * 0.875 + 12.5, 1) THEN 'A'
                WHEN pct_chronically_absent < round(baseline * 0.9375 + 6.25, 1) THEN 'B'
                WHEN lower_bound_ci <= round(baseline * 0.9375 + 6.25, 1) THEN 'C'
                WHEN lower_bound_ci < pct_chronically_absent_prior THEN 'D'
                WHEN lower_bound_ci >= pct_chronically_absent_prior THEN 'F' END AS reduction
    FROM (SELECT *, unnest(['standard', 'legacy', 'written']) AS rule_set
          FROM modeling_achievement_grades)
    LEFT JOIN subgroup_growth_quintiles USING (system, school, subgroup)
    LEFT JOIN modeling_ready_graduate USING (system, school, subgroup)
    LEFT JOIN modeling_absenteeism_indicator a USING (system, school, subgroup)
    LEFT JOIN modeling_elpa_indicator USING (system, school, subgroup)
), pairs AS (
    SELECT rule_set, ready, system, school, subgroup, pool, designation_ineligible,
           CASE WHEN subgroup <> 'All Students' THEN NULL WHEN designation_ineligible = 1 THEN false
                ELSE grade_grad = 'F' END AS priority_grad,
           grade_achievement, growth AS grade_growth, grade_grad || grade_grad_target AS grade_grad,
           ready || grade_ready_grad_target AS grade_ready_grad,
           grade_absenteeism || reduction AS grade_absenteeism,
           grade_exit || grade_growth_standard AS grade_elpa
    FROM letters
), points AS (
    SELECT rule_set, ready, system, school, subgroup, pool, designation_ineligible, priority_grad,
           (strpos('FDCBA', list_min(string_split(COLUMNS('^grade_.*'), ''))) - 1)::INTEGER AS "\0"
    FROM pairs
)
SELECT *,
       0 * grade_achievement + if(pool = 'K8', 45, 30) + if(grade_elpa IS NULL, 5, 0)
           AS weight_achievement,
       0 * grade_growth + if(pool = 'K8', 35, 25) + if(grade_elpa IS NULL, 5, 0) AS weight_growth,
       0 * grade_grad + if(pool = 'HS' AND rule_set <> 'written', 5, NULL) AS weight_grad,
       0 * grade_ready_grad + if(pool = 'HS', if(rule_set = 'written', 25, 20), NULL)
           AS weight_ready_grad,
       0 * grade_absenteeism + 10 AS weight_absenteeism,
       0 * grade_elpa + 10 AS weight_elpa,
       list_sum([0, weight_achievement, weight_growth, weight_grad, weight_ready_grad,
                 weight_absenteeism, weight_elpa])::INTEGER AS total_weight,
       floor(10 * list_sum([weight_achievement * grade_achievement, weight_growth * grade_growth,
                            weight_grad * grade_grad, weight_ready_grad * grade_ready_grad,
                            weight_absenteeism * grade_absenteeism, weight_elpa * grade_elpa])
             / nullif(total_weight, 0) + 0.5) / 10 AS subgroup_average
FROM points
