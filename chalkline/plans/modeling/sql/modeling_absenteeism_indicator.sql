WITH rates AS (
    SELECT districtnumber AS system, schoolnumber AS school, standard_name AS subgroup,
           total_students_w_abs AS n,
           floor(1000 * (num_chronic::BIGINT + num_severe) / nullif(n, 0) + 0.5) / 10 AS rate,
           rate / 100 AS p
    FROM absence_counts
    JOIN subgroup_labels ON label = absence_counts.subgroup
    WHERE year = 2015 AND label IN ('All Students', 'BHN', 'ED', 'EL/T1/T2', 'SWD', 'Super')
)
SELECT system, school, subgroup, n AS enrolled, rate AS pct_chronically_absent,
       pct_chronically_absent_prior, amo_target, amo_target_4,
       CASE WHEN n >= 30 AND p BETWEEN 0 AND 1 THEN
           round(100 * (p + 1.9208 / n - 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n))
                 / (1 + 3.8416 / n) + 1e-12, 1) END AS lower_bound_ci,
       CASE WHEN n >= 30 THEN
           'ABCDF'[1 + (rate > 8)::INT + (rate > 12)::INT + (rate > 17)::INT + (rate > 24)::INT]
       END AS grade_absenteeism,
       CASE WHEN n < 30 THEN NULL WHEN rate <= amo_target_4 THEN 'A' WHEN rate < amo_target THEN 'B'
            WHEN lower_bound_ci <= amo_target THEN 'C'
            WHEN lower_bound_ci < pct_chronically_absent_prior THEN 'D'
            WHEN lower_bound_ci >= pct_chronically_absent_prior THEN 'F' END
           AS grade_absenteeism_reduction
FROM rates
LEFT JOIN modeling_absence_targets USING (system, school, subgroup)
