SELECT * EXCLUDE (all_students_pct) FROM preview_blends WHERE all_students_pct = 60
