WITH moves AS (
    SELECT if(m.school IS NULL, 'absent', coalesce(m.final_grade, 'ungraded')) AS grade_from,
           if(p.school IS NULL, 'absent', coalesce(rtrim(p.final_grade, '-'), 'ungraded'))
               AS grade_to,
           count(*) AS n_schools,
           count(*) FILTER (m.targeted_support + p.targeted_support = 2) AS n_targeted_both
    FROM modeling_final_grades m
    FULL JOIN preview_final_grades p ON m.system = p.system AND m.school = p.school
    GROUP BY ALL
)
SELECT *, floor(1000 * n_schools / sum(n_schools) OVER (PARTITION BY grade_from) + 0.5) / 10
          AS pct_of_from
FROM moves
