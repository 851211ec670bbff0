WITH overall AS (
    SELECT district_number AS system, school_number AS school, year, trend, growth_level
    FROM value_added
    WHERE test = 'Combined' AND subject = 'Overall'
)
SELECT *
FROM (SELECT system, school, max(growth_level) AS growth_level
      FROM overall WHERE year = 2015 GROUP BY ALL)
LEFT JOIN (SELECT system, school, max(growth_level) AS growth_level_lag
           FROM overall WHERE year = 2014 AND trend = 'One-Year Trend' GROUP BY ALL)
USING (system, school)
