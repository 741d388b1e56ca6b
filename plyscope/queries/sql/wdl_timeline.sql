SELECT game_id, game_offset, row_number() OVER (PARTITION BY game_id, game_offset ORDER BY ply) - 1 AS move_index,
    ply, winning_chance, drawing_chance, losing_chance
FROM latest
