WITH overall AS (
    SELECT *, coalesce(growth_level IN ('Level 4', 'Level 5')
                       AND growth_level_lag IN ('Level 4', 'Level 5'), false) AS safe_harbor,
           ceil(count(*) FILTER (year = '2015') OVER (PARTITION BY pool) / 20) AS cut
    FROM modeling_accountability_file
    WHERE subject = 'Success Rate' AND subgroup = 'All Students'
)
SELECT system, school, pool, designation_ineligible, pct_prof_adv, safe_harbor,
       CASE WHEN pct_prof_adv IS NOT NULL THEN rank() OVER (
           PARTITION BY pool, designation_ineligible, safe_harbor ORDER BY pct_prof_adv NULLS LAST)
       END AS rate_rank,
       coalesce(designation_ineligible = 0 AND NOT safe_harbor AND rate_rank <= cut, false)
           AS bottom_five
FROM overall
WHERE year = '3 Year'
