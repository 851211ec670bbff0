SELECT system, race, is_ed, is_swd, is_el,
       grouping(system, race, is_ed, is_swd, is_el) AS grouping_id, count(*) AS n_students,
       count(*) FILTER (chronic) AS n_chronically_absent,
       (2000 * n_chronically_absent + n_students) // (2 * n_students) / 10
           AS pct_chronically_absent,
       n_students < 30 AS is_small
FROM student_chronic_absence
WHERE half_year
GROUP BY CUBE (system, race, is_ed, is_swd, is_el)
