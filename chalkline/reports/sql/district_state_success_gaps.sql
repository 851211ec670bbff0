WITH cells AS (
    SELECT system, year, subgroup, sum(valid_tests) AS tests, sum(n_success) AS successes
    FROM preview_subject_cells
    GROUP BY year, subject, subgroup, ROLLUP (system)
), rates AS (
    SELECT system, year, subgroup, sum(if(tests < 30, 0, tests))::BIGINT AS valid_tests,
           sum(if(tests < 30, 0, successes))::BIGINT AS n_success,
           floor(1000 * n_success / nullif(valid_tests, 0) + 0.5) AS tenths
    FROM cells
    GROUP BY system, year, subgroup
)
SELECT if(r.system IS NULL, 'state', 'district') AS scope, r.* EXCLUDE (tenths),
       r.tenths / 10 AS pct_on_mastered, (r.tenths - a.tenths) / 10 AS gap
FROM rates r
LEFT JOIN rates a
  ON a.subgroup = 'All Students' AND a.year = r.year AND a.system IS NOT DISTINCT FROM r.system
