WITH statuses AS (
    SELECT system, school, grade, student_key,
           10 * sum(n_absences) >= nullif(sum(isp_days), 0) AS chronic
    FROM attendance_span_dedup
    GROUP BY ALL
), stays AS (
    SELECT * FROM class_stays JOIN statuses USING (system, school, grade, student_key)
), pairs AS (
    SELECT system, school, grade, own.student_key, own.chronic, other.chronic AS other_is_chronic,
           own.student_key = other.student_key AS is_self,
           least(own.last_day, other.last_day) - greatest(own.first_day, other.first_day) + 1
               AS n_days
    FROM stays own JOIN stays other USING (system, school, grade)
    WHERE n_days > 0
), sums AS (
    SELECT system, school, grade, student_key, chronic,
           sum(if(is_self, n_days, 0))::BIGINT AS enrolled_days,
           sum(if(is_self, 0, n_days))::BIGINT AS classmate_days,
           sum(if(other_is_chronic AND NOT is_self, n_days, 0))::BIGINT AS chronic_classmate_days
    FROM pairs
    GROUP BY ALL
)
SELECT *, classmate_days / enrolled_days AS mean_classmates,
       chronic_classmate_days / nullif(classmate_days, 0) AS exposure
FROM sums
