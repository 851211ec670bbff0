WITH underserved AS (
    SELECT a.*
    FROM preview_subgroup_averages a
    JOIN subgroup_labels ON label = subgroup AND is_main AND code <> 'all'
    QUALIFY NOT (code = 'super' AND count(subgroup_average) OVER (PARTITION BY system, school) > 1)
)
SELECT * FROM preview_subgroup_averages
UNION ALL BY NAME
SELECT system, school, pool, 'Subgroups' AS subgroup, avg(grade_achievement) AS grade_achievement,
       avg(grade_growth) AS grade_growth, avg(grade_grad) AS grade_grad,
       avg(grade_ready_grad) AS grade_ready_grad, avg(grade_absenteeism) AS grade_absenteeism,
       avg(grade_elpa) AS grade_elpa
FROM underserved
GROUP BY ALL
