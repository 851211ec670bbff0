SELECT DISTINCT system, school, grade, student_key, begin_date AS first_day,
       coalesce(end_date, DATE '2016-05-31') AS last_day
FROM attendance_span_dedup
WHERE first_day <= last_day
