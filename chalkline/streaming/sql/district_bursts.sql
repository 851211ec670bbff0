WITH steps AS (
    SELECT district_no AS system, school_no, received_at,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER own) > 604800000000 AS is_break
    FROM attendance_spans
    WINDOW own AS (PARTITION BY district_no ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY system ORDER BY received_at) AS burst,
           max(received_at) OVER () AS latest
    FROM steps
)
SELECT system, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS n_rows, count(DISTINCT school_no) AS n_schools,
       CASE WHEN max(latest) > last_received_at + INTERVAL 168 HOUR
            THEN last_received_at + INTERVAL 168 HOUR END AS alerted_at
FROM numbered
GROUP BY system, burst
