WITH schools AS (
    SELECT rule_set, system, school FROM modeling_gap_closure_by_rules
    UNION SELECT rule_set, system, school FROM modeling_support_by_rules
), graded AS (
    SELECT rule_set, ready, system, school, h.pool, h.designation_ineligible,
           coalesce(h.priority_grad, false) AS priority_grad,
           subgroup_average AS achievement_average,
           'FDCBA'[1 + ceil(subgroup_average)::INTEGER] AS achievement_grade,
           gap_closure_average, gap_closure_grade,
           coalesce(round(0.6 * subgroup_average::DECIMAL(3, 1)
                          + 0.4 * gap_closure_average::DECIMAL(3, 1), 1)::DOUBLE,
                    subgroup_average) AS overall_average,
           t.* EXCLUDE (rule_set, system, school),
           CASE WHEN h.designation_ineligible = 1 THEN NULL
                WHEN h.priority_grad OR bottom_five THEN 'F'
                ELSE 'DDCBA'[1 + ceil(overall_average)::INTEGER] END AS corrected_grade,
           CASE WHEN rule_set <> 'legacy' THEN corrected_grade
                WHEN h.designation_ineligible = 1 THEN NULL WHEN h.priority_grad THEN 'F'
                WHEN overall_average > 0 THEN 'DCBA'[ceil(overall_average)::INTEGER]
                WHEN bottom_five THEN 'F' END AS final_grade,
           title_1
    FROM schools
    LEFT JOIN (SELECT * FROM modeling_heat_maps_by_rules WHERE subgroup = 'All Students') h
    USING (rule_set, system, school)
    LEFT JOIN modeling_gap_closure_by_rules USING (rule_set, system, school)
    LEFT JOIN modeling_support_by_rules t USING (rule_set, system, school)
    LEFT JOIN modeling_bottom_five USING (system, school)
    LEFT JOIN title_1_status USING (system, school)
)
SELECT * EXCLUDE (corrected_grade)
       REPLACE (CASE WHEN final_grade IS NULL OR designation_ineligible IS NULL OR priority_grad
                     THEN 0 WHEN final_grade = 'D' THEN 1
                     ELSE coalesce(targeted_support, 0) END AS targeted_support)
FROM graded
