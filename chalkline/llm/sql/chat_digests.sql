WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), gathered AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained,
        sum(length(text)
            + len(regexp_extract_all(text, '\[\\*(/?(SYS|INST|ROLE)|SAYS)\]|<\\*/?s>'))
            + length(CASE role WHEN 'system' THEN '[SYS][/SYS]' WHEN 'user' THEN '[INST][/INST]'
                WHEN 'assistant' THEN '<s></s>' ELSE '[ROLE][SAYS][/ROLE]' || role END)) AS n_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, n_chars::BIGINT AS formatted_chars
FROM gathered
