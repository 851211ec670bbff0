SELECT system, school, g.short_name AS subgroup,
       count(literacy + composite) AS valid_tests,
       count(*) FILTER (literacy >= 5 AND composite >= 5) AS exit_count,
       sum(CASE WHEN time_in_esl BETWEEN 0 AND 4 THEN 0.2 * (time_in_esl + 1) ELSE 1.2 END)::DOUBLE
           AS exit_denom,
       count(composite - composite_prior) AS growth_standard_denom,
       count(*) FILTER (composite - composite_prior >= 0.7) AS met_growth_standard
FROM elpa_current_records
JOIN subgroup_labels g
  ON CASE g.code WHEN 'all' THEN true WHEN 'el' THEN true WHEN 'ed' THEN is_ed
                 WHEN 'swd' THEN is_swd WHEN 'bhn' THEN is_black OR is_hispanic OR is_native
                 WHEN 'black' THEN is_black WHEN 'hispanic' THEN is_hispanic
                 WHEN 'native' THEN is_native WHEN 'hpi' THEN is_hpi WHEN 'asian' THEN is_asian
                 WHEN 'white' THEN is_white END
WHERE g.label = g.standard_name
GROUP BY ALL
