SELECT game_id, game_offset, turn, count(*) AS moves,
    count(*) FILTER (judgement = 'Inaccuracy') AS inaccuracies,
    count(*) FILTER (judgement = 'Mistake') AS mistakes,
    count(*) FILTER (judgement = 'Blunder') AS blunders,
    avg(swing) AS mean_swing, max(swing) AS max_swing,
    min(fullmove_number) FILTER (is_error) AS first_error_move, min(clock) AS min_clock
FROM latest
GROUP BY ALL
