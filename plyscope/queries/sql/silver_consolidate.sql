SELECT time_control, count(*) AS moves, count(DISTINCT (game_id, game_offset)) AS games,
    count(DISTINCT (game_id, game_offset, turn, fullmove_number)) AS move_keys,
    count(*) - count(clock) AS null_clocks, count(*) FILTER (isinf(mate_in)) AS infinite_mates,
    sum(cp_score)::BIGINT AS cp_sum
FROM silver_moves
GROUP BY time_control
