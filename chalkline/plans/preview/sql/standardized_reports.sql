SELECT r.* REPLACE (coalesce(standard_name, r.subgroup) AS subgroup)
FROM reported_rates r
LEFT JOIN subgroup_labels ON label = r.subgroup
WHERE r.subgroup NOT LIKE 'Non-%'
QUALIFY r.subgroup = min(r.subgroup) OVER (
    PARTITION BY measure_name, year, system, school, coalesce(standard_name, r.subgroup))
