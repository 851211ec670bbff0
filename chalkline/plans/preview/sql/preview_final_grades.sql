SELECT * EXCLUDE (all_students_pct) FROM preview_grades_by_blend WHERE all_students_pct = 60
