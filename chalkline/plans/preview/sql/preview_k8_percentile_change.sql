WITH pairs AS (
    SELECT c.system, c.school, c.subgroup, p.pct_on_mastered AS pct_on_mastered_prior,
           c.pct_on_mastered, c.upper_bound_ci
    FROM preview_success_rates c
    LEFT JOIN preview_success_rates p
      ON p.year = 2015 AND p.system = c.system AND p.school = c.school AND p.subgroup = c.subgroup
    WHERE c.year = 2017 AND c.pool = 'K8'
), tenths AS (
    SELECT system, school, subgroup,
           floor(1000 * count(*) OVER (peers ORDER BY pct_on_mastered)
                 / count(*) OVER peers + 0.5) AS latest,
           floor(1000 * count(*) OVER (peers ORDER BY pct_on_mastered_prior)
                 / count(*) OVER peers + 0.5) AS earlier
    FROM pairs
    WHERE pct_on_mastered + pct_on_mastered_prior IS NOT NULL
    WINDOW peers AS (PARTITION BY subgroup)
)
SELECT pairs.*, latest / 10 AS pctile_current, earlier / 10 AS pctile_prior,
       (latest - earlier) / 10 AS pctile_change,
       CASE WHEN least(latest, earlier) >= 950 THEN 'B' WHEN pctile_change >= 10 THEN 'A'
            WHEN pctile_change > 0 THEN 'B' WHEN pctile_change >= -2 THEN 'C'
            WHEN pctile_change >= -10 THEN 'D' WHEN pctile_change < -10 THEN 'F' END
           AS grade_achievement_target
FROM pairs
LEFT JOIN tenths USING (system, school, subgroup)
