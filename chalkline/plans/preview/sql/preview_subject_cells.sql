SELECT year, system, school,
       CASE WHEN subject = 'RLA' OR grade::INTEGER <= 8 THEN core ELSE subject END AS subject,
       subgroup, pool, coalesce(sum(valid_tests), 0)::BIGINT AS valid_tests,
       sum(CASE WHEN year = 2015 THEN coalesce(n_prof, 0)::BIGINT + coalesce(n_adv, 0)
                ELSE coalesce(n_on_track, 0)::BIGINT + coalesce(n_mastered, 0) END)::BIGINT
           AS n_success
FROM preview_tested_rows
WHERE year >= 2015
GROUP BY ALL
