WITH days AS (
    SELECT DISTINCT student_key, day, n_schools FROM held_days WHERE n_schools > 1
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY student_key, n_schools ORDER BY day)::INT AS run
    FROM days
)
SELECT student_key, min(day) AS first_day, max(day) AS last_day, n_schools
FROM runs
GROUP BY student_key, n_schools, run
