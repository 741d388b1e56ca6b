SELECT batch_file, count(*) AS moves, count(DISTINCT game_offset) AS games,
    min(game_offset) AS min_offset, max(game_offset) AS max_offset,
    count(*) - count(DISTINCT (game_id, game_offset, turn, fullmove_number)) AS repeated_rows
FROM silver_moves
GROUP BY batch_file
