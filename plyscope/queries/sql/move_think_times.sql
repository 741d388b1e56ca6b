SELECT game_id, game_offset, turn, fullmove_number, clock, start_clock, clock_delta, time_ratio
FROM timed
