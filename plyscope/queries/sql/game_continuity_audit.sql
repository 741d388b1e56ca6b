SELECT game_id, game_offset, min(ply) AS first_ply, max(ply) AS last_ply,
    max(ply) - min(ply) + 1 - count(*) AS missing_plies,
    count(*) FILTER (cp_score - eval_delta <> previous_cp) AS score_breaks
FROM sequenced
GROUP BY game_id, game_offset
HAVING first_ply > 1 OR missing_plies > 0 OR score_breaks > 0
