SELECT system, school, min_enrolled_pct, absent_pct, count(*) AS n_students,
       count(*) FILTER (100 * n_absences >= absent_pct * isp_days) AS n_chronically_absent,
       floor(1000 * n_chronically_absent / n_students + 0.5) / 10 AS pct_chronically_absent
FROM (
    SELECT *, unnest([5, 10, 15, 20]) AS absent_pct
    FROM (SELECT *, unnest([0, 25, 50, 75]) AS min_enrolled_pct FROM student_chronic_absence)
)
WHERE isp_days > 0 AND 100 * isp_days >= min_enrolled_pct * instructional_days
GROUP BY system, school, min_enrolled_pct, absent_pct
