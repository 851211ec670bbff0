WITH letters AS (
    SELECT system, school, subgroup, pool, designation_ineligible, grade_achievement,
           CASE WHEN subgroup = 'All Students' THEN grade_growth END AS grade_growth, grade_grad,
           grade_ready_grad, grade_absenteeism, grade_elpa, grade_achievement_abs,
           grade_achievement_target, grade_grad_abs, grade_grad_target, grade_ready_grad_abs,
           grade_ready_grad_target, grade_absenteeism_abs, grade_absenteeism_reduction
    FROM preview_achievement_grades
    JOIN school_directory USING (system, school)
    LEFT JOIN preview_growth_grades USING (system, school)
    LEFT JOIN preview_grad_grades USING (system, school, subgroup)
    LEFT JOIN preview_ready_grad_grades USING (system, school, subgroup)
    LEFT JOIN preview_absenteeism_grades USING (system, school, subgroup)
    LEFT JOIN preview_elpa_grades USING (system, school, subgroup)
), points AS (
    SELECT system, school, subgroup, pool, designation_ineligible,
           (strpos('FDCBA', COLUMNS('^grade_.*')) - 1)::INTEGER AS "\0"
    FROM letters
)
SELECT *,
       0 * grade_achievement + if(pool = 'K8', 45, 30) + if(grade_elpa IS NULL, 5, 0)
           AS weight_achievement,
       0 * grade_growth + if(pool = 'K8', 35, 25) + if(grade_elpa IS NULL, 5, 0) AS weight_growth,
       0 * grade_grad + if(pool = 'HS', 5, NULL) AS weight_grad,
       0 * grade_ready_grad + if(pool = 'HS', 20, NULL) AS weight_ready_grad,
       0 * grade_absenteeism + 10 AS weight_absenteeism,
       0 * grade_elpa + 10 AS weight_elpa,
       list_sum([0, weight_achievement, weight_growth, weight_grad, weight_ready_grad,
                 weight_absenteeism, weight_elpa])::INTEGER AS total_weight,
       floor(10 * list_sum([weight_achievement * grade_achievement, weight_growth * grade_growth,
                            weight_grad * grade_grad, weight_ready_grad * grade_ready_grad,
                            weight_absenteeism * grade_absenteeism, weight_elpa * grade_elpa])
             / nullif(total_weight, 0) + 0.5) / 10 AS subgroup_average
FROM points
