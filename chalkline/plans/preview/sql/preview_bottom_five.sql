WITH rates AS (
    SELECT system, school, d.pool, designation_ineligible, sum(valid_tests)::BIGINT AS valid_tests,
           floor(1000 * sum(n_success) / nullif(sum(valid_tests), 0) + 0.5) / 10 AS pct_on_mastered
    FROM preview_subject_counts
    JOIN school_directory d USING (system, school)
    WHERE year >= 2016 AND subgroup = 'All Students'
    GROUP BY ALL
), ranked AS (
    SELECT *,
           CASE WHEN pct_on_mastered IS NOT NULL THEN rank() OVER (
               PARTITION BY pool, designation_ineligible ORDER BY pct_on_mastered NULLS LAST)
           END AS rank_om,
           (SELECT ceil(count(*) / 20) FROM school_directory WHERE pool = 'HS') AS hs_cut,
           (SELECT ceil(count(*) / 20) FROM school_directory WHERE pool = 'K8') AS k8_cut
    FROM rates
)
SELECT * EXCLUDE (hs_cut, k8_cut),
       CASE WHEN designation_ineligible = 1 THEN 0
            WHEN pool IS NULL THEN CASE WHEN rank_om > hs_cut AND rank_om > k8_cut THEN 0 END
            ELSE (rank_om <= CASE pool WHEN 'HS' THEN hs_cut ELSE k8_cut END)::INTEGER END
           AS bottom_five
FROM ranked
