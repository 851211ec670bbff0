SELECT student_key, max(composite) AS composite_prior
FROM elpa_sittings
WHERE year = 2015
GROUP BY student_key
HAVING count(composite) = count(*)
