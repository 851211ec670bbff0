WITH failing AS (
    SELECT system, school FROM preview_bottom_five WHERE bottom_five = 1
), averages AS (
    SELECT system, school, code, designation_ineligible,
           CASE WHEN total_weight >= if(pool = 'K8', 60, 70) THEN subgroup_average END AS average,
           ceil(count(average) OVER (PARTITION BY code) / 20) AS cut
    FROM preview_subgroup_averages
    JOIN subgroup_labels ON label = subgroup AND code NOT IN ('all', 'super')
), flags AS (
    SELECT system, school, code,
           (rank() OVER (PARTITION BY code ORDER BY average) <= cut)::INTEGER AS flag
    FROM averages
    ANTI JOIN failing USING (system, school)
    WHERE designation_ineligible = 0 AND average IS NOT NULL
)
SELECT system, school,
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
       max(flag) AS targeted_support
FROM (SELECT system, school FROM averages UNION SELECT * FROM failing)
LEFT JOIN flags USING (system, school)
GROUP BY ALL
