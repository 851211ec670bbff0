WITH delivered AS (
    SELECT 'school_calendars' AS source, district_no AS system, school_no AS school
    FROM school_calendars
    UNION ALL SELECT 'school_base', system, school FROM school_base
    UNION ALL SELECT 'act_results', system, school FROM act_results
    UNION ALL SELECT 'value_added', district_number, school_number FROM value_added
    UNION ALL SELECT 'absence_counts', districtnumber, schoolnumber FROM absence_counts
    UNION ALL SELECT 'reported_rates', system, school FROM reported_rates
    UNION ALL SELECT 'attendance_spans', district_no, school_no FROM attendance_spans
    UNION ALL SELECT 'student_bands', system, school FROM student_bands
), expected AS (
    SELECT unnest(['school_calendars', 'school_base', 'act_results', 'value_added',
                   'absence_counts', 'reported_rates', 'attendance_spans', 'student_bands'])
               AS source, system, school
    FROM school_directory
)
SELECT source, system, school, 'not_in_directory' AS problem, count(*) AS n_rows
FROM delivered ANTI JOIN school_directory USING (system, school)
GROUP BY ALL
UNION ALL
SELECT *, 'not_in_source', 0 FROM expected ANTI JOIN delivered USING (source, system, school)
UNION ALL
SELECT 'school_base', system, school, 'name_mismatch', count(*)
FROM school_base b
JOIN school_directory d USING (system, school)
WHERE year IN (2014, 2015) AND (b.system_name IS DISTINCT FROM d.system_name
                                OR b.school_name IS DISTINCT FROM d.school_name)
GROUP BY ALL
