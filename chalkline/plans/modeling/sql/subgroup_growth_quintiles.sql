WITH counts AS (
    SELECT system, school, g.short_name AS subgroup, pool, designation_ineligible,
           count(*) AS n_matched, count(*) FILTER (moved_up) AS n_moved_up
    FROM student_band_moves m
    JOIN modeling_grade_pools USING (system, school)
    LEFT JOIN student_subgroup_flags USING (student_key)
    JOIN subgroup_labels g
      ON CASE g.code WHEN 'bhn' THEN m.race IN ('B', 'H', 'N') WHEN 'ed' THEN is_ed
                     WHEN 'swd' THEN is_swd WHEN 'el' THEN is_el
                     WHEN 'super' THEN m.race IN ('B', 'H', 'N') OR is_ed OR is_swd OR is_el
                     ELSE g.race = m.race END
    WHERE g.label = g.standard_name
    GROUP BY ALL
), rates AS (
    SELECT *, CASE WHEN n_matched >= 30 THEN floor(1000 * n_moved_up / n_matched + 0.5) / 10 END
              AS rate
    FROM counts
)
SELECT system, school, subgroup, n_matched, n_moved_up, rate AS pct_moved_up,
       CASE WHEN designation_ineligible = 0 AND rate IS NOT NULL THEN
           floor(1000 * count(rate) OVER (peers ORDER BY rate) / count(rate) OVER peers + 0.5) / 10
       END AS pctile_rank,
       'FDCBAA'[1 + floor(pctile_rank / 20)::INTEGER] AS grade_growth
FROM rates
WINDOW peers AS (PARTITION BY subgroup, pool, designation_ineligible)
