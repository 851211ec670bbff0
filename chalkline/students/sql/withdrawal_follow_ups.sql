WITH exits AS (
    SELECT DISTINCT system, school, student_key, last_day
    FROM dated_spans own
    WHERE last_day <= DATE '2016-05-31' - 30 AND NOT EXISTS (
        SELECT * FROM dated_spans
        WHERE system = own.system AND school = own.school AND student_key = own.student_key
          AND own.last_day + 1 BETWEEN first_day AND last_day
    )
), followed AS (
    SELECT own.*, bool_or(other.first_day <= own.last_day AND other.last_day > own.last_day)
                      AS is_held,
           min({day: other.first_day, system: other.system, school: other.school})
               FILTER (other.first_day - own.last_day BETWEEN 1 AND 30) AS arrival
    FROM exits own JOIN dated_spans other USING (student_key)
    GROUP BY ALL
)
SELECT system, school, student_key, last_day,
       CASE WHEN is_held THEN 'held_elsewhere'
            WHEN arrival IS NULL THEN 'unaccounted'
            WHEN arrival.system = system AND arrival.school = school THEN 'returned'
            ELSE 'moved' END AS outcome,
       if(is_held, NULL, arrival.system) AS next_system,
       if(is_held, NULL, arrival.school) AS next_school,
       if(is_held, NULL, arrival.day - last_day - 1)::INT AS days_away
FROM followed
