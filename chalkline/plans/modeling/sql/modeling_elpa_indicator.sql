SELECT *,
       CASE WHEN valid_tests >= 10
            THEN floor(10000 * exit_count / round(10 * exit_denom) + 0.5) / 10 END AS exit_percent,
       'ABCDF'[1 + (exit_percent < 36)::INT + (exit_percent < 24)::INT + (exit_percent < 12)::INT
                 + (exit_percent < 6)::INT] AS grade_exit,
       CASE WHEN growth_standard_denom >= 10
            THEN floor(1000 * met_growth_standard / growth_standard_denom + 0.5) / 10 END
           AS met_growth_percent,
       'ABCDF'[1 + (met_growth_percent < 70)::INT + (met_growth_percent < 60)::INT
                 + (met_growth_percent < 45)::INT + (met_growth_percent < 30)::INT]
           AS grade_growth_standard
FROM elpa_subgroup_counts
