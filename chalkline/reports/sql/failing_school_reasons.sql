SELECT system, school, coalesce(bottom_five = 1, false) AS in_bottom_five,
       coalesce(priority_grad = 1, false) AS low_graduation,
       ARRAY(SELECT subgroup FROM preview_participation_subgroups p
             WHERE p.system = f.system AND p.school = f.school AND meet_95_participation = 0
             ORDER BY subgroup) AS low_participation_subgroups,
       'DDCBA'[1 + ceil(final_average)::INTEGER] AS grade_on_average, title_1
FROM preview_final_grades f
LEFT JOIN preview_bottom_five USING (system, school)
LEFT JOIN title_1_status USING (system, school)
WHERE final_grade = 'F'
