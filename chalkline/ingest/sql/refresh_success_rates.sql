WITH cells AS (
    SELECT year, system, school, subgroup,
           CASE WHEN subject = 'RLA' OR grade::INTEGER <= 8 THEN core ELSE subject END AS subject,
           sum(valid_tests) AS tests,
           sum(list_sum(if(year = 2015, [0, n_prof, n_adv], [0, n_on_track, n_mastered])))
               AS successes
    FROM preview_tested_rows
    WHERE year >= 2015 AND epoch(received_at) < epoch(make_date(year, 9, 1))
    GROUP BY ALL
), first_delivery AS (
    SELECT year, system, school, subgroup, sum(if(tests >= 30, tests, 0))::BIGINT AS n,
           floor(1000 * sum(if(tests >= 30, successes, 0)) / nullif(n, 0) + 0.5) / 10 AS rate
    FROM cells
    GROUP BY year, system, school, subgroup
)
SELECT year, system, school, subgroup, n AS valid_tests_before, rate AS pct_on_mastered_before,
       valid_tests, pct_on_mastered,
       CASE WHEN n IS NULL THEN 'inserted'
            WHEN n = valid_tests AND rate IS NOT DISTINCT FROM pct_on_mastered THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM preview_success_rates
LEFT JOIN first_delivery USING (year, system, school, subgroup)
