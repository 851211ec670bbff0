WITH cells AS (
    SELECT year, system, school, subject, subgroup,
           count(*) FILTER (list_sum([0, n_prof, n_adv, n_on_track, n_mastered]) > valid_tests)
               AS successes_over_tests,
           count(*) FILTER (tested > enrolled) AS tested_over_enrolled,
           count(*) FILTER (grad_count > grad_cohort) AS graduates_over_cohort,
           count(*) - count(DISTINCT b) AS repeated_row,
           (sum(coalesce(valid_tests, 0)) FILTER (grade IS DISTINCT FROM 'All Grades')
            - sum(coalesce(valid_tests, 0)) FILTER (grade = 'All Grades'))::BIGINT
               AS subtotal_mismatch
    FROM school_base b
    GROUP BY ALL
)
SELECT *
FROM cells
UNPIVOT (amount FOR rule IN (successes_over_tests, tested_over_enrolled, graduates_over_cohort,
                             repeated_row, subtotal_mismatch))
WHERE amount <> 0
