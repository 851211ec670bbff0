SELECT system, count(*) AS n_schools,
       count(*) FILTER (final_grade LIKE 'A%') AS n_a,
       count(*) FILTER (final_grade LIKE 'B%') AS n_b,
       count(*) FILTER (final_grade LIKE 'C%') AS n_c,
       count(*) FILTER (final_grade = 'D') AS n_d,
       count(*) FILTER (final_grade = 'F') AS n_f,
       count(*) - count(final_grade) AS n_ungraded,
       sum(targeted_support)::BIGINT AS n_targeted_support,
       coalesce(sum(size), 0)::BIGINT AS n_students,
       coalesce(sum(size) FILTER (final_grade IN ('D', 'F')), 0)::BIGINT AS n_students_d_f,
       avg(final_average) AS mean_final_average
FROM preview_final_grades
LEFT JOIN (
    SELECT system, school, n_students AS size
    FROM reported_rates
    WHERE measure_name = 'chronic_absence' AND year = 2017 AND subgroup = 'All Students'
) USING (system, school)
GROUP BY system
