WITH marked AS (
    SELECT *, max(instructional_days) OVER student > 0
              AND sum(isp_days) OVER student > max(instructional_days) OVER student AS is_over,
           half_year AND count(*) FILTER (half_year) OVER student > 1 AS is_repeated
    FROM student_chronic_absence
    WINDOW student AS (PARTITION BY student_key)
)
SELECT system, school, count(DISTINCT student_key) AS n_students,
       count(DISTINCT student_key) FILTER (is_over) AS n_over_enrolled,
       count(DISTINCT student_key) FILTER (is_repeated) AS n_counted_twice
FROM marked
GROUP BY ALL
