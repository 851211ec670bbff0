SELECT 'modeling_accountability_file' AS output_name, count(*) AS n_rows,
       count(DISTINCT (system, school)) AS n_schools
FROM modeling_accountability_file
UNION ALL
SELECT 'modeling_elpa_indicator', count(*), count(DISTINCT (system, school))
FROM modeling_elpa_indicator
UNION ALL
SELECT 'modeling_absenteeism_indicator', count(*), count(DISTINCT (system, school))
FROM modeling_absenteeism_indicator
UNION ALL
SELECT 'modeling_ready_graduate', count(*), count(DISTINCT (system, school))
FROM modeling_ready_graduate
UNION ALL
SELECT 'subgroup_growth_quintiles', count(*), count(DISTINCT (system, school))
FROM subgroup_growth_quintiles
UNION ALL
SELECT 'modeling_heat_map', count(*), count(DISTINCT (system, school))
FROM modeling_heat_map
UNION ALL
SELECT 'modeling_final_grades', count(*), count(DISTINCT (system, school))
FROM modeling_final_grades
