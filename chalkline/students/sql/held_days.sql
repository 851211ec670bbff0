SELECT *, count(*) OVER (PARTITION BY student_key, day) AS n_schools
FROM (
    SELECT DISTINCT system, school, student_key, unnest(
        generate_series(begin_date, coalesce(end_date, DATE '2016-05-31'), INTERVAL 1 DAY)
    )::DATE AS day
    FROM (
        SELECT * FROM attendance_span_dedup
        QUALIFY count(DISTINCT (system, school)) OVER (PARTITION BY student_key) > 1
    )
)
