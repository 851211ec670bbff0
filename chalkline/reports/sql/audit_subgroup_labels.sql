WITH delivered AS (
    SELECT 'school_base' AS source, year, subgroup AS label, system, school FROM school_base
    UNION ALL SELECT 'act_results', year, subgroup, system, school FROM act_results
    UNION ALL
    SELECT 'absence_counts', year, subgroup, districtnumber, schoolnumber FROM absence_counts
    UNION ALL SELECT 'reported_rates', year, subgroup, system, school FROM reported_rates
)
SELECT source, year, label, standard_name, count(*) AS n_rows,
       count(DISTINCT (system, school)) AS n_schools
FROM delivered
LEFT JOIN subgroup_labels USING (label)
GROUP BY ALL
