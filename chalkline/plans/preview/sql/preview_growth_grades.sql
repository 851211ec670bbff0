WITH indexes AS (
    SELECT system, school, growth_index
    FROM preview_hs_growth_composites
    JOIN school_directory USING (system, school)
    WHERE pool = 'HS'
    UNION ALL
    SELECT system, school, max(composite_index)
    FROM value_added
    JOIN school_directory ON system = district_number AND school = school_number
    WHERE pool = 'K8' AND year = 2017 AND test = 'Combined' AND subject = 'School-Wide'
    GROUP BY ALL
)
SELECT * EXCLUDE (i),
       'ABCDF'[1 + (i < 2)::INT + (i < 1)::INT + (i < -1)::INT + (i < -2)::INT] AS grade_growth
FROM (SELECT *, round(growth_index, 9) AS i FROM indexes)
