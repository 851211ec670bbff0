WITH contributions AS (
    SELECT year, system, school, subgroup, valid_tests, n_success
    FROM modeling_subject_counts
    WHERE subject NOT IN ('ACT Composite', 'Graduation Rate')
    UNION ALL
    SELECT year, system, school, short_name,
           if(valid_tests_nogradcohort >= 30, valid_tests_nogradcohort, 0),
           if(valid_tests_nogradcohort >= 30, coalesce(num_21_orhigher_nogradcohort, 0), 0)
    FROM act_results
    JOIN school_directory USING (system, school)
    JOIN subgroup_labels ON label = subgroup
    WHERE year IN (2014, 2015)
), totals AS (
    SELECT coalesce(year::VARCHAR, '3 Year') AS year, system, school, 'Success Rate' AS subject,
           subgroup, sum(valid_tests)::BIGINT AS valid_tests, sum(n_success)::BIGINT AS n_success
    FROM contributions c
    GROUP BY system, school, subgroup, ROLLUP (c.year)
    UNION ALL
    SELECT year::VARCHAR, system, school, subject, subgroup, valid_tests, n_success
    FROM modeling_subject_counts
    WHERE subject IN ('ACT Composite', 'Graduation Rate')
)
SELECT *, floor(1000 * n_success / nullif(valid_tests, 0) + 0.5) / 10 AS pct_prof_adv FROM totals
