SELECT measure_name, system, school, subgroup, rate,
       round(amo_target::DECIMAL(18, 9), 1)::DOUBLE AS delivered_target,
       round(rate::DECIMAL(18, 9) * 0.9375 + 6.25, 1)::DOUBLE AS expected_target,
       round(amo_target_double::DECIMAL(18, 9), 1)::DOUBLE AS delivered_stretch,
       round(rate::DECIMAL(18, 9) * 0.875 + 12.5, 1)::DOUBLE AS expected_stretch,
       CASE WHEN rate IS NULL THEN 'no_rate'
            WHEN amo_target + amo_target_double IS NULL
            THEN if(n_students < 30, 'too_small', 'missing_target')
            WHEN greatest(abs(delivered_target - expected_target),
                          abs(delivered_stretch - expected_stretch)) > 0.15
            THEN 'off_formula' ELSE 'ok' END AS finding
FROM reported_rates
WHERE year = 2016 AND measure_name IN ('graduation', 'ready_graduate')
