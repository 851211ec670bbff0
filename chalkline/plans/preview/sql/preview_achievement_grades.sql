WITH graded AS (
    SELECT * FROM preview_hs_target_grades
    UNION ALL BY NAME
    SELECT * FROM preview_k8_percentile_change
), grid AS (
    SELECT system, school, unnest((SELECT list(DISTINCT subgroup) FROM graded)) AS subgroup
    FROM (SELECT DISTINCT system, school FROM graded)
)
SELECT system, school, subgroup, pct_on_mastered_prior, pct_on_mastered, upper_bound_ci, amo_target,
       amo_target_4, pctile_current, pctile_prior,
       'ABCDF'[1 + (pct_on_mastered < 50)::INT + (pct_on_mastered < 45)::INT
                 + (pct_on_mastered < 35)::INT + (pct_on_mastered < 25)::INT]
           AS grade_achievement_abs,
       grade_achievement_target,
       CASE WHEN grade_achievement_abs || grade_achievement_target IS NOT NULL
            THEN least(grade_achievement_abs, grade_achievement_target) END AS grade_achievement
FROM grid
LEFT JOIN graded USING (system, school, subgroup)
