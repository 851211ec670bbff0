WITH subjects AS (
    SELECT system, school, subgroup, subject, sum(enrolled) AS enrolled, sum(tested) AS tested
    FROM preview_tested_rows
    WHERE year = 2017 AND pool IS NOT NULL AND is_main
    GROUP BY ALL
), totals AS (
    SELECT system, school, subgroup,
           coalesce(sum(enrolled) FILTER (enrolled >= 30), 0)::BIGINT AS enrolled,
           coalesce(sum(tested) FILTER (enrolled >= 30), 0)::BIGINT AS tested
    FROM subjects
    GROUP BY ALL
)
SELECT *, floor(100 * tested / nullif(enrolled, 0) + 0.5)::BIGINT AS participation_rate,
       (participation_rate >= 95)::INTEGER AS meet_95_participation
FROM totals
