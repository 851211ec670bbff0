SELECT system, school, subgroup,
       CASE WHEN n_students >= 30 THEN pct_chronically_absent END AS pct_ca_prior,
       round(pct_ca_prior::DECIMAL(18, 1) * 0.9375, 1)::DOUBLE AS amo_target,
       round(pct_ca_prior::DECIMAL(18, 1) * 0.875, 1)::DOUBLE AS amo_target_4
FROM school_chronic_absence_rates
