WITH averages AS (
    SELECT rule_set, system, school, code, is_main, designation_ineligible,
           CASE WHEN total_weight = 100 THEN subgroup_average END AS average,
           ceil(count(average) OVER (PARTITION BY rule_set, code) / 20) AS cut
    FROM modeling_heat_maps_by_rules
    JOIN subgroup_labels
      ON short_name = subgroup AND label = standard_name AND code NOT IN ('all', 'super')
), flags AS (
    SELECT rule_set, system, school, code, is_main,
           (rank() OVER (PARTITION BY rule_set, code ORDER BY average) <= cut)::INTEGER AS flag
    FROM averages
    ANTI JOIN (SELECT * FROM modeling_bottom_five WHERE bottom_five) USING (system, school)
    WHERE designation_ineligible = 0 AND average IS NOT NULL
), schools AS (
    SELECT rule_set, system, school FROM averages
    UNION
    SELECT unnest(['standard', 'legacy', 'written']), system, school FROM modeling_bottom_five
)
SELECT rule_set, system, school,
       max(flag) FILTER (code = 'bhn') AS targeted_support_bhn,
       max(flag) FILTER (code = 'ed') AS targeted_support_ed,
       max(flag) FILTER (code = 'swd') AS targeted_support_swd,
       max(flag) FILTER (code = 'el') AS targeted_support_el,
       max(flag) FILTER (code = 'black') AS targeted_support_black,
       max(flag) FILTER (code = 'hispanic') AS targeted_support_hispanic,
       max(flag) FILTER (code = 'native') AS targeted_support_native,
       max(flag) FILTER (code = 'hpi') AS targeted_support_hpi,
       max(flag) FILTER (code = 'asian') AS targeted_support_asian,
       max(flag) FILTER (code = 'white') AS targeted_support_white,
       max(flag) FILTER (is_main OR rule_set <> 'written') AS targeted_support
FROM schools
LEFT JOIN flags USING (rule_set, system, school)
GROUP BY ALL
