WITH enrolments AS (
    SELECT system, school, student_key, grade,
           CASE WHEN ethnic_origin IN ('B', 'H', 'N', 'P', 'A', 'W') THEN ethnic_origin
                WHEN ethnic_origin IS NOT NULL THEN 'other' END AS race,
           coalesce(sum(isp_days), 0)::BIGINT AS isp_days, sum(n_absences)::BIGINT AS n_absences
    FROM attendance_span_dedup
    GROUP BY ALL
)
SELECT system, school, student_key, grade, race,
       CASE WHEN grade IN ('09', '10', '11', '12') THEN '9-12' ELSE 'K-8' END AS grade_band,
       isp_days, n_absences, instructional_days,
       CASE WHEN isp_days > 0 THEN 10 * n_absences >= isp_days END AS chronic,
       coalesce(isp_days > 0 AND 2 * isp_days >= instructional_days, false) AS half_year,
       coalesce(is_ed, false) AS is_ed, coalesce(is_swd, false) AS is_swd,
       coalesce(is_el, false) AS is_el
FROM enrolments
JOIN school_calendars ON system = district_no AND school = school_no
LEFT JOIN student_subgroup_flags USING (student_key)
