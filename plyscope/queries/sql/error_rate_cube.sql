SELECT coalesce(t, 'ALL') AS time_control_type, coalesce(c, 'ALL') AS category, coalesce(p, 'ALL') AS piece_type,
    count(DISTINCT (game_id, game_offset)) AS games, count(*) AS moves,
    count(*) FILTER (judgement = 'Inaccuracy') AS inaccuracies,
    count(*) FILTER (judgement = 'Mistake') AS mistakes,
    count(*) FILTER (judgement = 'Blunder') AS blunders,
    count(judgement) / count(*) AS error_rate
FROM (SELECT *, time_control_type AS t, category AS c, coalesce(piece_type, 'NONE') AS p FROM latest)
GROUP BY CUBE (t, c, p)
HAVING count(*) > 0
