WITH months AS (
    SELECT range::DATE AS month, last_day(range) AS month_end
    FROM range(DATE '2015-08-01', DATE '2016-06-01', INTERVAL 1 MONTH)
), pairs AS (
    SELECT *, greatest(least(last_day, month_end) - greatest(first_day, month) + 1, 0) AS n_days
    FROM class_stays, months
)
SELECT system, school, grade, month, count(*) FILTER (n_days > 0) AS n_stays,
       count(*) FILTER (first_day BETWEEN month AND month_end) AS n_entries,
       count(*) FILTER (last_day BETWEEN month AND month_end) AS n_exits,
       sum(n_days)::BIGINT AS student_days, student_days / day(month_end) AS average_membership
FROM pairs
GROUP BY system, school, grade, month, month_end
