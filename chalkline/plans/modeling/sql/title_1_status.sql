SELECT system, school,
       EXISTS (
           SELECT 1 FROM title_1_list
           WHERE regexp_full_match(school_id[1:3], '[0-9]+')
             AND regexp_full_match(school_id[5:8], '[0-9]+')
             AND TRY_CAST(school_id[1:3] AS BIGINT) = system
             AND TRY_CAST(school_id[5:8] AS BIGINT) = school
       )::INTEGER AS title_1
FROM school_directory
