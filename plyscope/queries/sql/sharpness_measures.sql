SELECT game_id, game_offset, turn, fullmove_number,
    total_chance, sharp_logit, sharp_harmonic, sharp_entropy, sharp_gaussian
FROM sharpness
