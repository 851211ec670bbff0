SELECT district_no AS system, school_no AS school, student_key, grade, begin_date, end_date,
       isp_days, coalesce(cnt_total, 0) AS n_absences, instructional_program_num, ethnic_origin,
       received_at
FROM attendance_spans
WHERE regexp_full_match(grade, 'K|0[1-9]|1[0-2]')
