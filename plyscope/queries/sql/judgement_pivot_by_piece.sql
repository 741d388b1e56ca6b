SELECT time_control_type, piece_type,
    nullif(count(*) FILTER (judgement IS NULL), 0) / count(*) AS no_error,
    nullif(count(*) FILTER (judgement = 'Inaccuracy'), 0) / count(*) AS inaccuracy,
    nullif(count(*) FILTER (judgement = 'Mistake'), 0) / count(*) AS mistake,
    nullif(count(*) FILTER (judgement = 'Blunder'), 0) / count(*) AS blunder
FROM labelled
GROUP BY time_control, time_control_type, piece_moved, piece_type
ORDER BY time_control, piece_moved NULLS FIRST
