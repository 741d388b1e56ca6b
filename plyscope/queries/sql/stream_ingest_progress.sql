SELECT date_trunc('hour', written_at) AS hour_start, count(DISTINCT batch_file) AS batch_files,
    count(DISTINCT (game_id, game_offset)) AS games, count(*) AS moves, max(game_offset) AS max_offset
FROM silver_moves
GROUP BY ALL
