SELECT game_id, game_offset, turn, fullmove_number, move, cp_score, eval_delta, winning_chance, clock, batch_file
FROM latest
