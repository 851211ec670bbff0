-- Blended scores under each share of weight for all students. Averages are fractions with a
-- denominator of at most 600,000, so adding 1e-9 only decides exact halves.
WITH pairs AS (
    SELECT unnest([40, 50, 60, 80, 100]) AS all_students_pct, a.*,
           [a.grade_achievement, a.grade_growth, a.grade_grad, a.grade_ready_grad,
            a.grade_absenteeism, a.grade_elpa] AS own,
           [s.grade_achievement, s.grade_growth, s.grade_grad, s.grade_ready_grad,
            s.grade_absenteeism, s.grade_elpa] AS summary
    FROM preview_heat_map a
    LEFT JOIN preview_heat_map s
      ON s.subgroup = 'Subgroups' AND s.system = a.system AND s.school = a.school
    WHERE a.subgroup = 'All Students'
), blended AS (
    SELECT *, [coalesce((all_students_pct * own[i] + (100 - all_students_pct) * summary[i]) / 100,
                        own[i]) FOR i IN range(1, 7)] AS b
    FROM pairs
)
SELECT all_students_pct, system, school, pool, designation_ineligible,
       CASE WHEN pool <> 'HS' THEN NULL WHEN designation_ineligible = 1 THEN 0
            ELSE (grade_grad_abs = 0)::INTEGER END AS priority_grad,
       b[1] AS grade_achievement, b[2] AS grade_growth, b[3] AS grade_grad,
       b[4] AS grade_ready_grad, b[5] AS grade_absenteeism, b[6] AS grade_elpa,
       round(list_sum([weight_achievement * b[1], weight_growth * b[2], weight_grad * b[3],
                       weight_ready_grad * b[4], weight_absenteeism * b[5], weight_elpa * b[6]])
             / nullif(total_weight, 0) + 1e-9, 1) AS final_average
FROM blended
