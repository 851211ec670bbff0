SELECT min_n, pool, subgroup, count(DISTINCT (system, school)) AS n_schools,
       count(DISTINCT (system, school)) FILTER (valid_tests >= min_n) AS n_rated,
       sum(valid_tests)::BIGINT AS tests_total,
       sum(if(valid_tests >= min_n, valid_tests, 0))::BIGINT AS tests_counted,
       floor(1000 * tests_counted / nullif(tests_total, 0) + 0.5) / 10 AS pct_tests_counted
FROM (SELECT *, unnest([10, 20, 30, 40]) AS min_n FROM preview_subject_cells)
WHERE year = 2017 AND pool IS NOT NULL
GROUP BY min_n, pool, subgroup
