SELECT system, school, subgroup, pool, designation_ineligible,
       'FDCBAA'[1 + floor(pctile_rank / 20)::INTEGER] AS grade_relative_achievement,
       CASE WHEN pct_prof_adv >= amo_target_4 THEN 'A' WHEN pct_prof_adv > amo_target THEN 'B'
            WHEN upper_bound_ci >= amo_target THEN 'C'
            WHEN upper_bound_ci > pct_prof_adv_prior THEN 'D'
            WHEN upper_bound_ci <= pct_prof_adv_prior THEN 'F' END AS grade_achievement_amo,
       CASE WHEN grade_relative_achievement || grade_achievement_amo IS NOT NULL
            THEN least(grade_relative_achievement, grade_achievement_amo) END AS grade_achievement,
       CASE WHEN regexp_full_match(growth_level, 'Level [1-5]')
            THEN 'FDCBA'[growth_level[7]::INTEGER] END AS grade_value_added
FROM modeling_accountability_file
WHERE year = '2015' AND subject = 'Success Rate'
