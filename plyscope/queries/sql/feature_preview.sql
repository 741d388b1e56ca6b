SELECT * FROM standardized
ORDER BY game_offset, game_id, fullmove_number, turn DESC, COLUMNS(*)
LIMIT 10
