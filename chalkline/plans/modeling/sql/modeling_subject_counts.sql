WITH delivered AS (
    SELECT year, system, school, short_name AS subgroup, subject,
           coalesce(regexp_full_match(grade, '[0-8]'), false) AS is_early,
           CASE WHEN subject IN ('Algebra I', 'Algebra II') THEN 'Math'
                WHEN subject IN ('English I', 'English II', 'English III') THEN 'ELA'
                WHEN subject IN ('Biology I', 'Chemistry') THEN 'Science' END AS core,
           CASE subject WHEN 'Graduation Rate' THEN grad_cohort ELSE valid_tests END AS tests,
           CASE subject WHEN 'Graduation Rate' THEN grad_count
                        WHEN 'ACT Composite' THEN n_21_and_above ELSE n_prof END AS proficient,
           n_adv
    FROM school_base
    JOIN school_directory USING (system, school, system_name, school_name)
    JOIN subgroup_labels ON label = school_base.subgroup
    WHERE year IN (2014, 2015)
      AND (subject IN ('Graduation Rate', 'ACT Composite')
           OR coalesce(grade, '') NOT IN ('All Grades', 'Missing Grade'))
), cells AS (
    SELECT year, system, school,
           CASE WHEN subject = 'RLA' THEN 'ELA' WHEN is_early THEN coalesce(core, subject)
                ELSE subject END AS subject,
           subgroup, max(core) FILTER (NOT is_early) AS core, coalesce(sum(tests), 0) AS tests,
           coalesce(sum(proficient), 0) + coalesce(sum(n_adv), 0) AS successes
    FROM delivered
    GROUP BY ALL
)
SELECT year, system, school, subject, subgroup,
       coalesce('HS ' || replace(core, 'ELA', 'English'), subject) AS subject_label,
       if(tests < 30, 0, tests)::BIGINT AS valid_tests,
       if(tests < 30, 0, successes)::BIGINT AS n_success
FROM cells
