WITH points AS (
    SELECT system, school, subgroup,
           unnest(['achievement', 'growth', 'grad', 'ready_grad', 'absenteeism', 'elpa'])
               AS indicator,
           unnest([*COLUMNS('^weight_')]) AS weight,
           unnest([grade_achievement, grade_growth, grade_grad, grade_ready_grad, grade_absenteeism,
                   grade_elpa]) AS score
    FROM preview_heat_map
), levers AS (
    SELECT system, school, indicator, a.weight, coalesce(s.score, a.score) AS summary,
           0.6 * a.score + 0.4 * summary AS blended,
           0.6 * least(a.score + 1, 4) + 0.4 * least(summary + 1, 4) AS raised
    FROM (SELECT * FROM points WHERE subgroup = 'All Students' AND weight IS NOT NULL) a
    LEFT JOIN (SELECT * FROM points WHERE subgroup = 'Subgroups') s
    USING (system, school, indicator)
), averages AS (
    SELECT *, round((sum(weight * blended) OVER alike + weight * (raised - blended))
                    / sum(weight) OVER alike + 1e-9, 1) AS average_then
    FROM levers
    WINDOW alike AS (PARTITION BY system, school)
)
SELECT system, school, indicator, weight, final_average AS average_now, final_grade AS grade_now,
       average_then,
       CASE WHEN final_grade IS NULL OR final_grade = 'F' THEN final_grade
            ELSE 'DDCBA'[1 + ceil(average_then)::INTEGER]
                 || if(average_then > 1 AND t.targeted_support = 1, '-', '') END AS grade_then
FROM averages
JOIN preview_final_grades USING (system, school)
LEFT JOIN preview_targeted_support t USING (system, school)
