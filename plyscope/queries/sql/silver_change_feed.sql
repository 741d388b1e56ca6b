WITH copies AS (
    SELECT DISTINCT game_id, game_offset, turn, fullmove_number, batch_file, written_at,
        struct_pack(
            site, white_elo, black_elo, white_rating_diff, black_rating_diff, eco, time_control, game_time, increment,
            result, termination, move, cp_score, winning_chance, drawing_chance, losing_chance, piece_moved, board_fen,
            is_check, mate_in, clock, eval_delta
        ) AS copied
    FROM silver_moves
),
compared AS (
    SELECT *, lag(copied) OVER in_order AS previous
    FROM copies
    WINDOW in_order AS (PARTITION BY game_id, game_offset, turn, fullmove_number ORDER BY written_at, batch_file)
),
signed AS (
    SELECT *, 1 AS sign, copied AS told FROM compared WHERE copied IS DISTINCT FROM previous
    UNION ALL
    SELECT *, -1, previous FROM compared WHERE copied IS DISTINCT FROM previous AND previous IS NOT NULL
)
SELECT game_id, game_offset, turn, fullmove_number,
    row_number() OVER (PARTITION BY game_id, game_offset, turn, fullmove_number ORDER BY written_at, batch_file, sign)
        - 1 AS change_no,
    sign, batch_file, written_at, told.time_control, told.move, told.cp_score, told.eval_delta, told.winning_chance,
    told.losing_chance, told.clock
FROM signed
