SELECT game_id, game_offset, turn, fullmove_number, move, chance_before, chance_after, swing, judgement,
    time_control_type, piece_type, player_elo
FROM labelled
WHERE is_error
