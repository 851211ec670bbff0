WITH stages AS (
    SELECT district_no AS system, school_no AS school, 1 AS stage FROM attendance_spans
    UNION ALL SELECT system, school, 2 FROM graded_attendance
    UNION ALL
    SELECT system, school, 3
    FROM graded_attendance GROUP BY system, school, student_key, grade, begin_date, end_date
    UNION ALL SELECT system, school, 4 FROM attendance_span_dedup
    UNION ALL SELECT system, school, 5 FROM student_chronic_absence
    UNION ALL SELECT system, school, 6 FROM student_chronic_absence WHERE half_year
    UNION ALL
    SELECT system, school, 7
    FROM student_chronic_absence ANTI JOIN student_demographics USING (student_key)
    WHERE half_year
)
SELECT system, school, count(*) FILTER (stage = 1) AS n_rows,
       count(*) FILTER (stage = 2) AS n_graded_rows, count(*) FILTER (stage = 3) AS n_spans,
       count(*) FILTER (stage = 4) AS n_kept_spans, count(*) FILTER (stage = 5) AS n_student_rows,
       count(*) FILTER (stage = 6) AS n_half_year,
       count(*) FILTER (stage = 7) AS n_without_demographics
FROM stages
GROUP BY ALL
