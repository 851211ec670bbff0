WITH days AS (
    SELECT student_key, 2016 AS year, system, school, coalesce(sum(isp_days), 0) AS isp_days,
           sum(n_absences) AS n_absences
    FROM attendance_span_dedup
    GROUP BY ALL
), main_schools AS (
    SELECT student_key, year, system, school
    FROM (
        SELECT student_key, year, system, school, isp_days FROM days
        UNION ALL SELECT student_key, year, system, school, -1 FROM student_scores
        UNION ALL SELECT student_key, year, system, school, -1 FROM student_bands
    )
    QUALIFY row_number() OVER (
        PARTITION BY student_key, year ORDER BY isp_days DESC, system, school) = 1
), totals AS (
    SELECT student_key, year, sum(isp_days)::BIGINT AS isp_days,
           sum(n_absences)::BIGINT AS n_absences
    FROM days GROUP BY ALL
), scores AS (
    SELECT student_key, year, max(math_score) AS math_score, max(ela_score) AS ela_score,
           max(science_score) AS science_score
    FROM student_scores GROUP BY ALL
), bands AS (
    SELECT student_key, year, max(math_band) AS math_band, max(ela_band) AS ela_band
    FROM student_bands GROUP BY ALL
), composites AS (
    SELECT student_key, year, max(composite) AS composite FROM elpa_sittings GROUP BY ALL
)
SELECT * REPLACE (is_ed IS TRUE AS is_ed, is_swd IS TRUE AS is_swd, is_el IS TRUE AS is_el)
FROM main_schools
FULL JOIN totals USING (student_key, year)
FULL JOIN scores USING (student_key, year)
FULL JOIN bands USING (student_key, year)
FULL JOIN composites USING (student_key, year)
LEFT JOIN student_subgroup_flags USING (student_key)
