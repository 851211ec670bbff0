WITH results AS (
    SELECT *, 'Math' AS subject, math_band AS band FROM student_bands WHERE math_band IS NOT NULL
    UNION ALL
    SELECT *, 'ELA', ela_band FROM student_bands WHERE ela_band IS NOT NULL
), latest AS (
    SELECT system, school, student_key, subject, max(band) AS band
    FROM results WHERE year = 2015 GROUP BY ALL
), earlier AS (
    SELECT student_key, subject, max(band) AS band_prior FROM results WHERE year = 2014 GROUP BY ALL
), races AS (
    SELECT system, school, student_key, min(ethnic_origin) AS race
    FROM student_bands
    WHERE year = 2015 AND ethnic_origin IN ('A', 'B', 'H', 'N', 'P', 'W')
    GROUP BY ALL
)
SELECT system, school, student_key, subject, band_prior, band, band > band_prior AS moved_up, race
FROM latest
JOIN earlier USING (student_key, subject)
LEFT JOIN races USING (system, school, student_key)
