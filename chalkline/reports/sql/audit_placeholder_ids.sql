WITH records(source, student_key, district, school) AS (
    SELECT 'attendance_spans', student_key, district_no::VARCHAR, school_no FROM attendance_spans
    UNION ALL SELECT 'elpa_records', statestudentid, districtcode, schoolcode FROM elpa_records
    UNION ALL SELECT 'student_bands', student_key, system::VARCHAR, school FROM student_bands
    UNION ALL SELECT 'student_scores', student_key, system::VARCHAR, school FROM student_scores
), ids AS (
    SELECT source, student_key, count(*) AS n_rows, count(DISTINCT (district, school)) AS n_schools
    FROM records
    WHERE student_key IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT source, sum(n_rows)::BIGINT AS n_identified,
           greatest(ceil(n_identified / 10000), 20)::BIGINT AS suspect_from
    FROM ids
    GROUP BY source
)
SELECT totals.*, student_key, n_rows, n_schools
FROM totals
LEFT JOIN ids ON ids.source = totals.source AND n_rows >= suspect_from
