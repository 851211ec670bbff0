WITH best AS (
    SELECT * EXCLUDE (ethnic_origin, received_at), count(*) OVER span AS n_versions,
           min(received_at) OVER span AS first_received_at,
           max(received_at) OVER span AS last_received_at
    FROM graded_attendance
    WINDOW span AS (PARTITION BY system, school, student_key, grade, begin_date, end_date)
    QUALIFY row_number() OVER (span ORDER BY isp_days DESC NULLS LAST, n_absences DESC,
                               instructional_program_num DESC NULLS LAST) = 1
)
SELECT b.*, k.student_key IS NOT NULL AS usable
FROM best b
LEFT JOIN attendance_span_dedup k
  ON k.system = b.system AND k.school = b.school AND k.student_key = b.student_key
 AND k.grade = b.grade AND k.begin_date IS NOT DISTINCT FROM b.begin_date
 AND k.end_date IS NOT DISTINCT FROM b.end_date
