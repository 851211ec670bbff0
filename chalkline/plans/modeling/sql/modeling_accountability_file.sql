WITH rates AS (
    SELECT r.*, r.valid_tests AS n, r.pct_prof_adv / 100 AS p, e.valid_tests AS valid_tests_prior,
           e.pct_prof_adv AS pct_prof_adv_prior,
           r.subject = 'Success Rate' AND r.subgroup = 'All Students' AS is_overall
    FROM modeling_success_rates r
    LEFT JOIN modeling_success_rates e
      ON r.year = '2015' AND e.year = '2014' AND e.system = r.system AND e.school = r.school
     AND e.subject = r.subject AND e.subgroup = r.subgroup
    WHERE r.year <> '2014'
)
SELECT year, system, school, subject, subgroup, system_name, school_name, pool,
       designation_ineligible, valid_tests_prior, valid_tests, pct_prof_adv_prior, pct_prof_adv,
       CASE WHEN p BETWEEN 0 AND 1 THEN
           round(100 * (p + 1.9208 / n + 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n))
                 / (1 + 3.8416 / n) + 1e-12, 1) END AS upper_bound_ci,
       round(pct_prof_adv_prior::DECIMAL(18, 1) * 0.9375 + 6.25, 1)::DOUBLE AS amo_target,
       round(pct_prof_adv_prior::DECIMAL(18, 1) * 0.875 + 12.5, 1)::DOUBLE AS amo_target_4,
       CASE WHEN designation_ineligible = 0 AND p IS NOT NULL THEN
           floor(1000 * count(p) OVER (peers ORDER BY p) / count(p) OVER peers + 0.5) / 10
       END AS pctile_rank,
       CASE WHEN is_overall THEN growth_level END AS growth_level,
       CASE WHEN is_overall THEN growth_level_lag END AS growth_level_lag
FROM rates
JOIN modeling_grade_pools USING (system, school)
LEFT JOIN value_added_levels USING (system, school)
WINDOW peers AS (PARTITION BY year, subject, subgroup, pool, designation_ineligible)
