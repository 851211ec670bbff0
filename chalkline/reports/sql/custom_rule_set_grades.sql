SELECT system, school, ready AS grade_ready_grad, v.achievement_average, v.gap_closure_average,
       v.overall_average, v.final_grade, v.targeted_support, s.final_grade AS standard_grade,
       v.final_grade IS DISTINCT FROM s.final_grade AS regraded
FROM modeling_grades_by_rules v
JOIN modeling_final_grades s USING (system, school)
WHERE rule_set = 'written'
