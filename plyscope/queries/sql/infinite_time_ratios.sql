SELECT game_id, game_offset, turn, fullmove_number, start_clock, clock, time_ratio
FROM timed
WHERE isinf(time_ratio)
