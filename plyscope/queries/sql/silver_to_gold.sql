SELECT game_id, game_offset, eco, game_time, increment, result, termination, turn, move, fullmove_number, cp_score,
    winning_chance, drawing_chance, losing_chance, piece_type, is_check, mate_in, clock, eval_delta, judgement,
    time_control_type, player_elo, time_ratio, total_chance, array_to_string(ones, ',') AS tensor_ones
FROM timed JOIN board_ones USING (board_fen)
