WITH histories AS (
    SELECT m.*, avg(band) OVER elsewhere AS expected,
           var_pop(band) OVER alike * count(*) OVER alike / count(*) OVER elsewhere AS variance
    FROM student_band_moves m
    JOIN (SELECT system, school, student_key, max(grade) AS grade
          FROM student_bands WHERE year = 2015 GROUP BY ALL) USING (system, school, student_key)
    JOIN (SELECT student_key, max(math_band) AS math_prior, max(ela_band) AS ela_prior
          FROM student_bands WHERE year = 2014 GROUP BY ALL) USING (student_key)
    WINDOW alike AS (PARTITION BY subject, grade, math_prior, ela_prior),
           elsewhere AS (PARTITION BY subject, grade, math_prior, ela_prior ORDER BY system, school
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
), estimates AS (
    SELECT system, school, subject, count(*) AS n_students, avg(band - expected) AS growth_measure,
           sqrt(sum(variance)) / count(*) AS standard_error,
           growth_measure / nullif(standard_error, 0) AS growth_index, round(growth_index, 9) AS i,
           1 + (i >= -2)::INT + (i >= -1)::INT + (i >= 1)::INT + (i >= 2)::INT AS own
    FROM histories
    WHERE expected IS NOT NULL
    GROUP BY system, school, subject
), levels AS (
    SELECT district_number AS system, school_number AS school,
           if(subject = 'Numeracy', 'Math', 'ELA') AS subject,
           max(growth_level[7])::INTEGER AS vendor
    FROM value_added
    WHERE year = 2015 AND test = 'Combined' AND subject IN ('Numeracy', 'Literacy')
      AND regexp_full_match(growth_level, 'Level [1-5]')
    GROUP BY ALL
)
SELECT * EXCLUDE (i, own, vendor), 'Level ' || own AS growth_level,
       'Level ' || vendor AS vendor_level, own - vendor AS level_gap
FROM estimates
LEFT JOIN levels USING (system, school, subject)
