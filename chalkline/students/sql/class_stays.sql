WITH marked AS (
    SELECT *, first_day > 1 + max(last_day) OVER (
        PARTITION BY system, school, grade, student_key ORDER BY first_day, last_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS follows_gap
    FROM dated_spans
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY system, school, grade, student_key ORDER BY first_day, last_day
        ROWS UNBOUNDED PRECEDING
    ) AS stay
    FROM marked
)
SELECT system, school, grade, student_key, min(first_day) AS first_day, max(last_day) AS last_day
FROM numbered
GROUP BY system, school, grade, student_key, stay
