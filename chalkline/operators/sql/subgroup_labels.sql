-- Every accepted subgroup label with its standard name, short name and flag code.
SELECT unnest(list_prepend(standard_name, others)) AS label, standard_name,
       coalesce(short_name, standard_name) AS short_name, code,
       code IN ('all', 'bhn', 'ed', 'swd', 'el', 'super') AS is_main, race
FROM (VALUES
    ('all', 'All Students', NULL, []::VARCHAR[], NULL),
    ('bhn', 'Black/Hispanic/Native American', NULL, ['BHN'], NULL),
    ('ed', 'Economically Disadvantaged', NULL, ['ED'], NULL),
    ('swd', 'Students with Disabilities', NULL, ['SWD'], NULL),
    ('el', 'English Learners', NULL,
     ['English Learners with T1/T2', 'English Language Learners with T1/T2',
      'English Language Learners', 'EL/T1/T2'], NULL),
    ('super', 'Super Subgroup', NULL, ['Super'], NULL),
    ('black', 'Black or African American', 'Black', ['Black'], 'B'),
    ('hispanic', 'Hispanic', NULL, [], 'H'),
    ('native', 'American Indian or Alaska Native', 'Native American', ['Native American'], 'N'),
    ('hpi', 'Native Hawaiian or Other Pacific Islander', 'Hawaiian/Pacific Islander',
     ['HPI', 'Hawaiian or Pacific Islander', 'Native Hawaiian or Pacific Islander'], 'P'),
    ('asian', 'Asian', NULL, [], 'A'),
    ('white', 'White', NULL, [], 'W')
) AS v(code, standard_name, short_name, others, race)
