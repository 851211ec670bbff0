WITH schools AS (
    SELECT system, school FROM preview_blended_scores
    UNION SELECT system, school FROM preview_participation_schools
    UNION SELECT system, school FROM preview_targeted_support
), lettered AS (
    SELECT all_students_pct, system, school, b.* EXCLUDE (all_students_pct, system, school),
           t.* EXCLUDE (system, school, targeted_support),
           CASE WHEN b.designation_ineligible = 1 THEN NULL
                WHEN bottom_five = 1 OR meet_all_participation = 0 OR priority_grad = 1 THEN 'F'
                ELSE 'DDCBA'[1 + ceil(final_average)::INTEGER] END AS letter,
           CASE WHEN letter IS NULL OR b.designation_ineligible IS NULL OR priority_grad = 1 THEN 0
                WHEN letter = 'D' THEN 1
                ELSE coalesce(t.targeted_support, 0) END AS targeted_support
    FROM (SELECT *, unnest([40, 50, 60, 80, 100]) AS all_students_pct FROM schools)
    LEFT JOIN preview_blends b USING (all_students_pct, system, school)
    LEFT JOIN preview_participation_schools USING (system, school)
    LEFT JOIN preview_targeted_support t USING (system, school)
    LEFT JOIN preview_bottom_five USING (system, school)
)
SELECT * EXCLUDE (letter, final_average), final_average,
       letter || if(letter < 'D' AND targeted_support = 1, '-', '') AS final_grade
FROM lettered
