WITH counts AS (
    SELECT system, school, pool, sum(valid_tests) FILTER (subgroup = 'All Students') AS n_tests,
           sum(n_success) FILTER (subgroup = 'All Students') AS n_successes,
           [sum(valid_tests) FILTER (subgroup = 'Black/Hispanic/Native American'),
            sum(valid_tests) FILTER (subgroup = 'Economically Disadvantaged'),
            sum(valid_tests) FILTER (subgroup = 'Students with Disabilities'),
            sum(valid_tests) FILTER (subgroup = 'English Learners')] AS in_groups
    FROM preview_subject_cells
    WHERE year = 2017 AND pool IS NOT NULL
    GROUP BY ALL
), profiles AS (
    SELECT system, school, pool, 100 * n_successes / n_tests AS success_rate,
           [(2000 * coalesce(n, 0) + n_tests) // (2 * n_tests) FOR n IN in_groups] AS tenths
    FROM counts
    WHERE n_tests >= 30
), pairs AS (
    SELECT own.system, own.school, own.pool, peer.system AS peer_system, peer.school AS peer_school,
           sqrt(list_sum([(own.tenths[i] - peer.tenths[i]) ** 2 FOR i IN [1, 2, 3, 4]])) / 10
               AS distance,
           own.success_rate, peer.success_rate AS peer_success_rate
    FROM profiles own
    JOIN profiles peer
        ON own.pool = peer.pool AND (own.system, own.school) <> (peer.system, peer.school)
)
SELECT system, school,
       row_number() OVER (PARTITION BY system, school ORDER BY distance, peer_system, peer_school)
           ::INT AS peer_rank,
       * EXCLUDE (system, school)
FROM pairs
QUALIFY peer_rank <= 10
