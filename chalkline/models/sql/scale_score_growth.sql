WITH best AS (
    SELECT student_key, system, school, year, grade, subject, max(score) AS score
    FROM (SELECT *, unnest(['Math', 'ELA', 'Science']) AS subject,
                 unnest([math_score, ela_score, science_score]) AS score FROM student_scores)
    WHERE grade IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
), standardised AS (
    SELECT *, (score - avg(score) OVER test) / nullif(stddev_pop(score) OVER test, 0) AS z
    FROM best
    WINDOW test AS (PARTITION BY year, subject, grade)
), priors AS (
    SELECT student_key, years.year, avg(z) AS prior
    FROM (SELECT DISTINCT student_key, year FROM standardised) years
    JOIN standardised earlier USING (student_key)
    WHERE earlier.year < years.year
    GROUP BY ALL
), histories AS (
    SELECT * FROM standardised JOIN priors USING (student_key, year) WHERE z IS NOT NULL
), residuals AS (
    SELECT *,
           z - regr_intercept(z, prior) OVER test - prior * regr_slope(z, prior) OVER test AS gain
    FROM histories
    WHERE prior IS NOT NULL
    WINDOW test AS (PARTITION BY year, subject, grade)
    QUALIFY count(*) OVER test >= 30 AND var_pop(prior) OVER test > 1e-9
)
SELECT year, system, school, subject, count(*) AS n_students, avg(gain) AS growth_measure,
       sqrt(sum(variance)) / count(*) AS standard_error,
       growth_measure / nullif(standard_error, 0) AS growth_index
FROM (SELECT *, var_pop(gain) OVER (PARTITION BY year, subject, grade) AS variance FROM residuals)
GROUP BY year, system, school, subject
