WITH learners AS (
    SELECT system, student_key, max(composite - composite_prior) AS gain
    FROM elpa_current_records
    WHERE system IS NOT NULL AND composite - composite_prior IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT student_key, if(10 * sum(n_absences) >= sum(isp_days), 'chronic', 'regular') AS status
    FROM student_chronic_absence
    GROUP BY student_key
    HAVING sum(isp_days) > 0
)
SELECT system, coalesce(status, 'unknown') AS attendance, count(*) AS n_students,
       count(*) FILTER (gain >= 0.7) AS n_met_growth,
       CASE WHEN n_students >= 10 THEN floor(1000 * n_met_growth / n_students + 0.5) / 10 END
           AS pct_met_growth
FROM learners
LEFT JOIN days USING (student_key)
GROUP BY system, status
