WITH underserved AS (
    SELECT h.*
    FROM modeling_heat_maps_by_rules h
    JOIN subgroup_labels ON label = subgroup AND is_main AND code <> 'all'
    QUALIFY NOT (code = 'super'
                 AND count(subgroup_average) OVER (PARTITION BY rule_set, system, school) > 1)
)
SELECT rule_set, system, school,
       floor(sum(total_weight * round(10 * subgroup_average))
             / sum(total_weight) FILTER (subgroup_average IS NOT NULL) + 0.5) / 10
           AS gap_closure_average,
       'FDCBA'[1 + ceil(gap_closure_average)::INTEGER] AS gap_closure_grade
FROM underserved
GROUP BY rule_set, system, school
