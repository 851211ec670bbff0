SELECT all_students_pct, system, school, b.final_average, b.final_grade,
       b.final_grade IS DISTINCT FROM f.final_grade AS regraded
FROM preview_grades_by_blend b
JOIN preview_final_grades f USING (system, school)
