WITH due AS (
    SELECT DISTINCT system, school, student_key, unnest(['Math', 'ELA']) AS subject
    FROM student_chronic_absence
    WHERE half_year AND grade BETWEEN '03' AND '09'
), sittings AS (
    SELECT student_key, year, grade, unnest(['Math', 'ELA']) AS subject,
           unnest([math_score, ela_score]) AS score
    FROM student_scores
), priors AS (
    SELECT * FROM sittings
    WHERE year = 2015 AND score IS NOT NULL AND grade IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_key, subject ORDER BY score DESC, grade DESC) = 1
), ranked AS (
    SELECT student_key, subject,
           100 * cume_dist() OVER (PARTITION BY subject, grade ORDER BY score) AS pctile
    FROM priors
), tested AS (
    SELECT DISTINCT student_key, subject, true AS is_tested
    FROM sittings WHERE year = 2016 AND score IS NOT NULL
)
SELECT system, school, subject, count(*) AS n_enrolled,
       count(*) FILTER (is_tested IS NULL) AS n_untested,
       count(pctile) FILTER (is_tested IS NULL) AS n_untested_with_prior,
       avg(pctile) FILTER (is_tested) AS prior_pctile_tested,
       avg(pctile) FILTER (is_tested IS NULL) AS prior_pctile_untested
FROM due
LEFT JOIN tested USING (student_key, subject)
LEFT JOIN ranked USING (student_key, subject)
GROUP BY ALL
