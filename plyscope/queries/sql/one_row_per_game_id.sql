SELECT game_id, game_offset, white_elo, black_elo, eco, time_control, result, move, cp_score, games, moves
FROM latest
JOIN (SELECT game_id, count(DISTINCT game_offset) AS games, count(*) AS moves FROM silver_moves GROUP BY game_id)
    USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_offset, ply) = 1
