WITH reports AS (
    SELECT *, dense_rank() OVER (ORDER BY system, school, student_key, grade, begin_date, end_date)
                  AS span,
           [coalesce(isp_days, -1), n_absences] AS extent
    FROM graded_attendance
), moments AS (
    SELECT DISTINCT system, school, student_key, received_at AS moment FROM reports
), in_force AS (
    SELECT system, school, student_key, grade, begin_date, end_date, span, moment,
           max(extent) AS now, max(extent) FILTER (received_at < moment) AS earlier
    FROM moments
    JOIN reports USING (system, school, student_key)
    WHERE received_at <= moment
    GROUP BY ALL
), judged AS (
    SELECT *,
           10 * sum(earlier[2]) OVER own >= nullif(sum(greatest(earlier[1], 0)) OVER own, 0)
               AS chronic_before,
           10 * sum(now[2]) OVER own >= nullif(sum(greatest(now[1], 0)) OVER own, 0) AS chronic
    FROM in_force
    WINDOW own AS (PARTITION BY system, school, student_key, moment)
)
SELECT system, school, student_key, grade, begin_date, end_date, moment AS corrected_at,
       (SELECT min(received_at) FROM reports WHERE span = judged.span AND extent = earlier)
           AS before_since,
       nullif(earlier[1], -1) AS isp_days_before, earlier[2] AS n_absences_before,
       nullif(now[1], -1) AS isp_days, now[2] AS n_absences, chronic_before, chronic
FROM judged
WHERE now <> earlier
