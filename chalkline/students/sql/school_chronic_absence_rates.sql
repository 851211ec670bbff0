SELECT system, school, g.standard_name AS subgroup, count(*) AS n_students,
       count(*) FILTER (chronic) AS n_chronically_absent,
       floor(1000 * n_chronically_absent / n_students + 0.5) / 10 AS pct_chronically_absent
FROM student_chronic_absence s
JOIN subgroup_labels g
  ON CASE g.code WHEN 'all' THEN true WHEN 'bhn' THEN s.race IN ('B', 'H', 'N')
                 WHEN 'ed' THEN is_ed WHEN 'swd' THEN is_swd WHEN 'el' THEN is_el
                 ELSE g.race = s.race END
WHERE half_year AND g.label = g.standard_name
GROUP BY system, school, g.standard_name
