SELECT student_key,
       count(*) FILTER (directcertecondis = 'Y') > 0 AS is_ed,
       count(*) FILTER (list_contains([p01, p02, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13,
                                       p14, p15, p17, p18], 'Y')) > 0 AS is_swd,
       count(*) FILTER (englishlearner = 'Y' OR transitional1 = 'Y' OR transitional2 = 'Y') > 0
           AS is_el
FROM student_demographics
GROUP BY student_key
