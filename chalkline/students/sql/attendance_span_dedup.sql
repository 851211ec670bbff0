SELECT * EXCLUDE (received_at)
FROM graded_attendance
WINDOW span AS (PARTITION BY system, school, student_key, grade, begin_date, end_date),
       tie AS (PARTITION BY system, school, student_key, grade, begin_date, end_date, isp_days,
                            n_absences)
QUALIFY row_number() OVER (span ORDER BY isp_days DESC, n_absences DESC,
                           instructional_program_num DESC, received_at,
                           ethnic_origin NULLS LAST) = 1
    AND count(*) OVER span IN (1, count(isp_days) OVER span)
    AND count(*) OVER tie IN (1, count(instructional_program_num) OVER tie)
