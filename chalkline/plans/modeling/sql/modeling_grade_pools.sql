SELECT system, school, system_name, school_name, designation_ineligible,
       CASE WHEN EXISTS (
           SELECT 1 FROM school_base b
           WHERE b.system = d.system AND b.school = d.school AND year = 2015
             AND subject = 'Graduation Rate' AND subgroup = 'All Students' AND grad_cohort >= 30
       ) THEN 'HS' ELSE 'K8' END AS pool
FROM school_directory d
