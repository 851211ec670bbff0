SELECT * REPLACE (CASE WHEN valid_tests < 30 THEN 0 ELSE valid_tests END AS valid_tests,
                  CASE WHEN valid_tests < 30 THEN 0 ELSE n_success END AS n_success)
FROM preview_subject_cells
