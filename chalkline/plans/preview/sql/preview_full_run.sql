SELECT 'preview_participation_subgroups' AS output_name, count(*) AS n_rows,
       count(DISTINCT (system, school)) AS n_schools
FROM preview_participation_subgroups
UNION ALL
SELECT 'preview_participation_schools', count(*), count(DISTINCT (system, school))
FROM preview_participation_schools
UNION ALL
SELECT 'preview_bottom_five', count(*), count(DISTINCT (system, school))
FROM preview_bottom_five
UNION ALL
SELECT 'preview_achievement_grades', count(*), count(DISTINCT (system, school))
FROM preview_achievement_grades
UNION ALL
SELECT 'preview_hs_growth_composites', count(*), count(DISTINCT (system, school))
FROM preview_hs_growth_composites
UNION ALL
SELECT 'preview_growth_grades', count(*), count(DISTINCT (system, school))
FROM preview_growth_grades
UNION ALL
SELECT 'preview_absenteeism_targets', count(*), count(DISTINCT (system, school))
FROM preview_absenteeism_targets
UNION ALL
SELECT 'preview_absenteeism_grades', count(*), count(DISTINCT (system, school))
FROM preview_absenteeism_grades
UNION ALL
SELECT 'preview_grad_grades', count(*), count(DISTINCT (system, school))
FROM preview_grad_grades
UNION ALL
SELECT 'preview_ready_grad_grades', count(*), count(DISTINCT (system, school))
FROM preview_ready_grad_grades
UNION ALL
SELECT 'preview_elpa_grades', count(*), count(DISTINCT (system, school))
FROM preview_elpa_grades
UNION ALL
SELECT 'preview_heat_map', count(*), count(DISTINCT (system, school))
FROM preview_heat_map
UNION ALL
SELECT 'preview_final_grades', count(*), count(DISTINCT (system, school))
FROM preview_final_grades
