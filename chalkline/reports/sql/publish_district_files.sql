SELECT system, school, nullif(system_name, '') AS system_name,
       nullif(school_name, '') AS school_name, f.pool, final_average, final_grade, targeted_support
FROM preview_final_grades f
LEFT JOIN school_directory USING (system, school)
