SELECT system, school, student_key,
       CASE WHEN timeinlepellinus IN ('<1', '0.1', '0.3', '0.5', '0.7', '3m', '8M') THEN 0
            WHEN regexp_full_match(timeinlepellinus, '[1-8]y|[1-5][+]|2Y')
            THEN timeinlepellinus[1]::INTEGER
            WHEN timeinlepellinus = '  ' THEN grade END AS time_in_esl,
       literacy, composite, composite_prior,
       student_key IN (SELECT student_key FROM student_demographics WHERE ed = 1) AS is_ed,
       coalesce(iepstatus = 'Y', false) AS is_swd,
       coalesce(ethnicityhispaniclatino = 'H', false) AS is_hispanic,
       coalesce(raceblack = 'Y', false) AS is_black,
       coalesce(raceamericanindianalaskanative = 'Y', false) AS is_native,
       coalesce(racepacificislander = 'Y', false) AS is_hpi,
       coalesce(raceasian = 'Y', false) AS is_asian,
       coalesce(racewhite = 'Y', false) AS is_white
FROM elpa_sittings
LEFT JOIN elpa_prior_scores USING (student_key)
WHERE year = 2016 AND coalesce(literacy, composite) IS NOT NULL
WINDOW taker AS (PARTITION BY system, school, student_key)
QUALIFY count(composite) OVER taker < count(*) OVER taker OR composite = max(composite) OVER taker
