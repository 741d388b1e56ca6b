SELECT archive_id, game_offset, strlen(pgn) AS pgn_bytes, pgn
FROM games
WHERE game_offset BETWEEN 5000 AND 50000
