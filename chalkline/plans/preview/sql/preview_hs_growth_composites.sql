WITH weighted AS (
    SELECT *, number_of_students / nullif(sum(number_of_students)
              OVER (PARTITION BY district_number, school_number), 0) AS w
    FROM value_added
    WHERE year = 2017 AND test = 'EOC' AND subject <> 'US History'
), schools AS (
    SELECT district_number AS system, school_number AS school,
           coalesce(sum(number_of_students), 0)::BIGINT AS n_students,
           CASE WHEN bool_and(w * growth_measure IS NOT NULL) THEN sum(w * growth_measure) END
               AS estimate,
           CASE WHEN bool_and(w * standard_error IS NOT NULL)
                THEN sqrt(sum((w * standard_error) ** 2)) END AS standard_error
    FROM weighted
    GROUP BY ALL
), indexes AS (
    SELECT *, estimate / nullif(standard_error, 0) AS growth_index, round(growth_index, 9) AS i
    FROM schools
)
SELECT * EXCLUDE (i),
       'Level ' || (1 + (i >= -2)::INT + (i >= -1)::INT + (i >= 1)::INT + (i >= 2)::INT)
           AS growth_level
FROM indexes
