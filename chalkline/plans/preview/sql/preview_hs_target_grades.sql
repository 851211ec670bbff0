WITH pairs AS (
    SELECT c.system, c.school, c.subgroup, p.pct_on_mastered AS pct_on_mastered_prior,
           c.pct_on_mastered, c.upper_bound_ci,
           round(p.pct_on_mastered::DECIMAL(18, 1) * 0.9375 + 6.25, 1)::DOUBLE AS amo_target,
           round(p.pct_on_mastered::DECIMAL(18, 1) * 0.875 + 12.5, 1)::DOUBLE AS amo_target_4
    FROM preview_success_rates c
    LEFT JOIN preview_success_rates p
      ON p.year = 2016 AND p.system = c.system AND p.school = c.school AND p.subgroup = c.subgroup
    WHERE c.year = 2017 AND c.pool = 'HS'
)
SELECT *,
       CASE WHEN pct_on_mastered >= amo_target_4 THEN 'A' WHEN pct_on_mastered > amo_target THEN 'B'
            WHEN upper_bound_ci >= amo_target THEN 'C'
            WHEN upper_bound_ci > pct_on_mastered_prior THEN 'D'
            WHEN upper_bound_ci <= pct_on_mastered_prior THEN 'F' END AS grade_achievement_target
FROM pairs
