WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY student_key ORDER BY begin_date, end_date NULLS LAST, system, school) AS place
    FROM attendance_span_dedup
    WHERE begin_date IS NOT NULL
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY student_key, system, school ORDER BY place) AS run
    FROM numbered
), stays AS (
    SELECT student_key, system, school, min(place) AS place, coalesce(sum(isp_days), 0) AS days,
           sum(n_absences) AS absences
    FROM runs
    GROUP BY student_key, system, school, run
), moves AS (
    SELECT student_key, system AS from_system, school AS from_school,
           lead(system) OVER later AS to_system, lead(school) OVER later AS to_school,
           days > 0 AND 10 * absences >= days AS chronic, 2 * days < instructional_days AS early
    FROM stays
    LEFT JOIN school_calendars ON system = district_no AND school = school_no
    WINDOW later AS (PARTITION BY student_key ORDER BY place)
)
SELECT from_system, from_school, to_system, to_school, count(*) AS n_transfers,
       count(DISTINCT student_key) AS n_students, count(*) FILTER (chronic) AS n_chronic,
       count(*) FILTER (early) AS n_early, count(*) FILTER (chronic AND early) AS n_chronic_early
FROM moves
WHERE to_school IS NOT NULL
GROUP BY ALL
