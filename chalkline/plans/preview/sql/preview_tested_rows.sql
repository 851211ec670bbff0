SELECT b.* EXCLUDE (subgroup), g.standard_name AS subgroup, g.is_main, d.pool,
       CASE WHEN regexp_full_match(subject, 'Math|Algebra II?|Geometry|Integrated Math I{1,3}')
            THEN 'Math'
            WHEN regexp_full_match(subject, 'ELA|RLA|English I{1,3}') THEN 'ELA'
            WHEN subject IN ('Science', 'Biology I', 'Chemistry') THEN 'Science' END AS core
FROM school_base b
JOIN school_directory d USING (system, school)
JOIN subgroup_labels g ON b.subgroup = g.label
WHERE regexp_full_match(grade, '[3-9]|1[0-2]') AND core IS NOT NULL
