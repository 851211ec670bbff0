WITH students AS (
    SELECT system, student_key, sum(isp_days) AS days, sum(n_absences) AS absences,
           ['All Students',
            if(bool_or(race IN ('B', 'H', 'N')), 'Black/Hispanic/Native American', NULL),
            if(bool_or(is_ed), 'Economically Disadvantaged', NULL),
            if(bool_or(is_swd), 'Students with Disabilities', NULL),
            if(bool_or(is_el), 'English Learners', NULL)] AS subgroups
    FROM student_chronic_absence
    GROUP BY student_key, ROLLUP (system)
    HAVING days > 0 AND 2 * days >= max(instructional_days)
)
SELECT if(system IS NULL, 'state', 'district') AS scope, system, subgroup, count(*) AS n_students,
       count(*) FILTER (10 * absences >= days) AS n_chronically_absent,
       floor(1000 * n_chronically_absent / n_students + 0.5) / 10 AS pct_chronically_absent
FROM (SELECT *, unnest(subgroups) AS subgroup FROM students)
WHERE subgroup IS NOT NULL
GROUP BY system, subgroup
