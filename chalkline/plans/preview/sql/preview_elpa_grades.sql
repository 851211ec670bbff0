SELECT system, school, subgroup, rate AS pct_met_growth_standard,
       CASE WHEN coalesce(n_students >= 10, true) THEN
           'ABCDF'[1 + (rate < 60)::INT + (rate < 50)::INT + (rate < 40)::INT + (rate < 25)::INT]
       END AS grade_elpa
FROM standardized_reports
WHERE measure_name = 'elpa_growth' AND year = 2017 AND subgroup <> 'Unidentified'
