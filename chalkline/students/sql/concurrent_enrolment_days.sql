SELECT system, school, student_key, count(*) AS enrolled_days,
       count(*) FILTER (n_schools > 1) AS shared_days,
       min(day) FILTER (n_schools > 1) AS first_shared,
       max(day) FILTER (n_schools > 1) AS last_shared, sum(1 / n_schools) AS apportioned_days
FROM held_days
GROUP BY ALL
HAVING shared_days > 0
