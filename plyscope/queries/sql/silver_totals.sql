SELECT count(*) AS total_moves, count(DISTINCT game_id) AS total_game_ids,
    count(DISTINCT (game_id, game_offset)) AS total_games, count(judgement) AS error_moves
FROM labelled
