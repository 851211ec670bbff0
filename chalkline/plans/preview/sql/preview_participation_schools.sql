SELECT system, school, bool_and(meet_95_participation = 1)::INTEGER AS meet_all_participation
FROM preview_participation_subgroups
GROUP BY ALL
