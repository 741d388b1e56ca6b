SELECT game_id, game_offset, turn, fullmove_number, count(*) AS copies,
    count(DISTINCT batch_file) AS batch_files, count(DISTINCT (cp_score, eval_delta)) AS score_versions
FROM silver_moves
GROUP BY ALL
HAVING count(*) > 1
