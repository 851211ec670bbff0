SELECT *, statestudentid AS student_key, schoolcode AS school,
       CASE WHEN regexp_full_match(districtcode[3:], '[0-9]{1,18}')
            THEN districtcode[3:]::BIGINT END AS system,
       CASE WHEN regexp_full_match(literacyperformancelevel, ' *[0-9]([.][0-9])? *')
            THEN trim(literacyperformancelevel)::DECIMAL(3, 1) END AS literacy,
       CASE WHEN regexp_full_match(performancelevelcomposite, ' *[0-9]([.][0-9])? *')
            THEN trim(performancelevelcomposite)::DECIMAL(3, 1) END AS composite
FROM elpa_records
WHERE statestudentid IS NOT NULL
