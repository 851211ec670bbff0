WITH reports AS (
    SELECT CASE WHEN districtnumber <> 792 THEN districtnumber
                WHEN schoolnumber IN (1, 5, 6, 195) THEN 793
                WHEN schoolnumber IN (3, 7, 20, 25, 30, 33, 90, 95, 150, 155, 170) THEN 794
                WHEN schoolnumber IN (8, 55, 60, 63, 65, 168, 183, 190) THEN 795
                WHEN schoolnumber IN (70, 100, 109, 111, 160) THEN 796
                WHEN schoolnumber = 116 THEN 797
                WHEN schoolnumber IN (78, 123, 130, 133) THEN 798 ELSE 792 END AS system,
           schoolnumber AS school, standard_name AS subgroup, pct_chronically_absent_prior,
           CASE WHEN total_students_w_abs >= 30
                THEN pct_chronically_absent_prior::DECIMAL(18, 9) END AS baseline,
           system <> districtnumber AS moved
    FROM absence_counts
    JOIN subgroup_labels ON label = absence_counts.subgroup
    WHERE year = 2014 AND label IN ('All Students', 'BHN', 'ED', 'EL/T1/T2', 'SWD', 'Super')
)
SELECT system, school, subgroup, pct_chronically_absent_prior,
       round(baseline * 0.9375, 1)::DOUBLE AS amo_target,
       round(baseline * 0.875, 1)::DOUBLE AS amo_target_4
FROM reports
QUALIFY NOT moved OR count(*) OVER (PARTITION BY system, school, subgroup) = 1
