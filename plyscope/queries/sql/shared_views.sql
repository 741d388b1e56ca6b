WITH
-- Every silver row with its labels.
swings AS (
    SELECT *,
        2 / (1 + exp(-0.00368208e0 * (cp_score - eval_delta))) - 1 AS chance_before,
        2 / (1 + exp(-0.00368208e0 * cp_score)) - 1 AS chance_after,
        abs(chance_after - chance_before) AS swing,
        if(turn, white_elo, black_elo) AS player_elo
    FROM silver_moves
),
labelled AS (
    SELECT *,
        CASE WHEN swing >= 0.3e0 THEN 'Blunder' WHEN swing >= 0.2e0 THEN 'Mistake' WHEN swing >= 0.1e0 THEN 'Inaccuracy'
        END AS judgement,
        swing >= 0.1e0 AS is_error,
        2 * fullmove_number - turn::INT AS ply,
        ['UNKNOWN', 'UNLIMITED', 'STANDARD', 'RAPID', 'BLITZ', 'BULLET'][time_control + 1] AS time_control_type,
        ['PAWN', 'KNIGHT', 'BISHOP', 'ROOK', 'QUEEN', 'KING'][piece_moved] AS piece_type,
        winning_chance + losing_chance AS total_chance,
        list_min([edge FOR edge IN range(800, 2601, 200) IF player_elo <= edge]) AS rating_edge,
        CASE WHEN player_elo <= 800 THEN '(-inf, 800]' WHEN player_elo > 2600 THEN '(2600, inf]'
            ELSE format('({}, {}]', rating_edge - 200, rating_edge)
        END AS category
    FROM swings
),
-- Every silver row with its use of the clock.
readings AS (
    SELECT game_id, game_offset, turn, fullmove_number,
        lag(max(clock)) OVER (PARTITION BY game_id, game_offset, turn ORDER BY fullmove_number) AS start_clock
    FROM silver_moves
    GROUP BY game_id, game_offset, turn, fullmove_number
),
timed AS (
    SELECT *,
        start_clock + increment - clock AS clock_delta,
        CASE WHEN clock_delta IS NULL THEN 0
            WHEN start_clock + increment <> 0 THEN clock_delta / (start_clock + increment)
            WHEN clock_delta = 0 THEN 'NaN'::DOUBLE
            ELSE sign(clock_delta) * 'Infinity'::DOUBLE
        END AS time_ratio
    FROM labelled JOIN readings USING (game_id, game_offset, turn, fullmove_number)
),
-- The latest copy of every move, and the same with what came before it.
latest AS (
    SELECT * FROM labelled
    QUALIFY row_number() OVER (
        PARTITION BY game_id, game_offset, turn, fullmove_number ORDER BY written_at DESC, batch_file DESC
    ) = 1
),
sequenced AS (
    SELECT this.*,
        lag(this.clock) OVER (PARTITION BY this.game_id, this.game_offset, this.turn ORDER BY this.ply) AS start_clock,
        earlier.ply AS previous_ply, earlier.cp_score AS previous_cp, earlier.judgement AS previous_judgement,
        earlier.board_fen AS board_before
    FROM latest AS this
    LEFT JOIN latest AS earlier
        ON this.game_id = earlier.game_id AND this.game_offset = earlier.game_offset AND this.ply = earlier.ply + 1
),
-- The four histograms, with their empty bins. Those of the clock see nothing but the bullet rows.
bullet_moves AS (
    SELECT judgement, start_clock + increment - clock AS clock_delta,
        if(clock_delta IS NULL, 0, clock_delta / nullif(start_clock + increment, 0)) AS time_ratio
    FROM labelled JOIN (
        SELECT game_id, game_offset, turn, fullmove_number,
            lag(max(clock)) OVER (PARTITION BY game_id, game_offset, turn ORDER BY fullmove_number) AS start_clock
        FROM silver_moves
        WHERE time_control = 5
        GROUP BY game_id, game_offset, turn, fullmove_number
    ) USING (game_id, game_offset, turn, fullmove_number)
    WHERE time_control = 5
),
histogram_values AS (
    SELECT 'error_rate_by_think_time' AS report, clock_delta AS x, judgement FROM bullet_moves
    UNION ALL SELECT 'error_rate_by_time_ratio', time_ratio, judgement FROM bullet_moves
    UNION ALL SELECT 'severity_by_time_ratio', time_ratio, judgement FROM bullet_moves
    UNION ALL SELECT 'severity_by_sharpness', total_chance, judgement FROM labelled
),
histogram_bins AS (
    SELECT report, bin::INT AS bin, bin = bins - 1 AS is_last,
        bin * (top / bins) AS low, if(is_last, top, (bin + 1) * (top / bins)) AS high
    FROM (
        VALUES ('error_rate_by_think_time', 99, 100e0), ('error_rate_by_time_ratio', 99, 1e0),
            ('severity_by_time_ratio', 49, 1e0), ('severity_by_sharpness', 29, 1e0)
    ) AS shapes(report, bins, top), unnest(range(bins)) AS numbers(bin)
),
histograms AS (
    SELECT b.report, bin, (low + high) / 2 AS bin_center, count(x) AS moves, count(judgement) AS errors,
        count(*) FILTER (judgement = 'Inaccuracy') AS inaccuracies,
        count(*) FILTER (judgement = 'Mistake') AS mistakes,
        count(*) FILTER (judgement = 'Blunder') AS blunders
    FROM histogram_bins AS b
    LEFT JOIN histogram_values AS v ON b.report = v.report AND x >= low AND x <= high AND (x < high OR is_last)
    GROUP BY ALL
),
-- Every silver row with the five measures of sharpness.
sharpness AS (
    SELECT *,
        greatest(winning_chance, 1e-12) AS w, greatest(losing_chance, 1e-12) AS l,
        ln(greatest(1 / w - 1, 1e-12)) + ln(greatest(1 / l - 1, 1e-12)) AS margin,
        if(abs(margin) < 1e-9, 'Infinity'::DOUBLE, pow(2 / margin, 2)) AS sharp_logit,
        4 * w * l / (w + l) AS sharp_harmonic,
        -total_chance * (w / (w + l) * ln(w / (w + l)) + l / (w + l) * ln(l / (w + l))) AS sharp_entropy,
        total_chance * exp(-(pow(winning_chance - 0.5, 2) + pow(losing_chance - 0.5, 2)) / 0.02) AS sharp_gaussian
    FROM labelled
),
-- Every distinct board with the indexes of the ones in its tensor. The letters run from a8 to h1.
spelled_boards AS (
    SELECT board_fen, array_to_string(
        [if(c BETWEEN '1' AND '8', repeat('.', ascii(c) - 48), c) FOR c IN string_split(board_fen, '') IF c <> '/'], ''
    ) AS letters
    FROM (SELECT DISTINCT board_fen FROM silver_moves)
),
board_ones AS (
    SELECT board_fen, list_sort([
        64 * (strpos('PNBRQKpnbrqk', letters[i + 1]) - 1) + 8 * (7 - i // 8) + i % 8
        FOR i IN range(64) IF letters[i + 1] <> '.'
    ]) AS ones
    FROM spelled_boards
),
-- The model matrix, raw and standardised.
features AS (
    SELECT game_id, game_offset, turn, fullmove_number, is_error::INT AS is_error,
        game_time::DOUBLE AS game_time, increment::DOUBLE AS increment, turn::DOUBLE AS white_moved,
        if(isinf(mate_in) OR mate_in = 0, 0.99e0 * tanh(cp_score / 2019), sign(cp_score)) AS cp_score,
        winning_chance, drawing_chance, losing_chance, is_check::DOUBLE AS is_check,
        if(isinf(mate_in), 0, mate_in) AS mate_in, eval_delta::DOUBLE AS eval_delta,
        player_elo::DOUBLE AS player_elo, time_ratio,
        if(time_control = 1, 1e0, 0) AS unlimited, if(time_control = 2, 1e0, 0) AS standard,
        if(time_control = 3, 1e0, 0) AS rapid, if(time_control = 4, 1e0, 0) AS blitz,
        if(time_control = 5, 1e0, 0) AS bullet,
        if(piece_moved = 1, 1e0, 0) AS pawn, if(piece_moved = 2, 1e0, 0) AS knight,
        if(piece_moved = 3, 1e0, 0) AS bishop, if(piece_moved = 4, 1e0, 0) AS rook,
        if(piece_moved = 5, 1e0, 0) AS queen, if(piece_moved = 6, 1e0, 0) AS king
    FROM timed
    WHERE isfinite(time_ratio)
),
standardized AS (
    SELECT unnest(label),
        coalesce(
            (COLUMNS(* EXCLUDE label) - avg(COLUMNS(* EXCLUDE label)) OVER ())
                / nullif(stddev_samp(COLUMNS(* EXCLUDE label)) OVER (), 0),
            0
        ) AS "\0"
    FROM (
        SELECT struct_pack(game_id, game_offset, turn, fullmove_number, is_error) AS label,
            * EXCLUDE (game_id, game_offset, turn, fullmove_number, is_error)
        FROM features
    )
),
-- Every distinct game with its tags.
games AS (SELECT DISTINCT * FROM pgn_games),
header_lines AS (
    SELECT archive_id, game_offset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(regexp_extract(pgn, '^([ \t\r]*\n)*(\[[^\n]*\n?)*'), chr(10)) AS lines FROM games)
),
tags AS (
    SELECT archive_id, game_offset, regexp_extract(line, '\w+') AS tag_name,
        arg_max(regexp_extract(line, '"(.*)"', 1), line_no) AS tag_value
    FROM header_lines
    WHERE regexp_full_match(line, '\[\w+ ".*"\][ \t\r]*')
    GROUP BY ALL
),
tagged_games AS (
    SELECT archive_id, game_offset, tag
    FROM games LEFT JOIN (
        SELECT archive_id, game_offset, map_from_entries(list((tag_name, tag_value))) AS tag FROM tags GROUP BY ALL
    ) USING (archive_id, game_offset)
),
-- Every TimeControl text with how it is read.
time_control_numbers AS (
    SELECT tag_value, games,
        if(contains(tag_value, '+'),
            [trim(tag_value[:strpos(tag_value, '+') - 1]), trim(tag_value[strpos(tag_value, '+') + 1:])],
            regexp_extract_all(tag_value, '\d+')) AS numbers,
        coalesce(regexp_full_match(numbers[1], '[+-]?\d{1,15}'), false)
            AND regexp_full_match(coalesce(numbers[2], '0'), '[+-]?\d{1,15}') AS readable
    FROM (SELECT coalesce(tag['TimeControl'], '') AS tag_value, count(*) AS games FROM tagged_games GROUP BY ALL)
),
time_controls AS (
    SELECT tag_value, games,
        if(readable, try_cast(numbers[1] AS BIGINT), 0) AS game_time,
        if(readable, coalesce(try_cast(numbers[2] AS BIGINT), 0), 0) AS increment,
        CASE WHEN NOT readable THEN 1 WHEN game_time + 40 * increment <= 179 THEN 5
            WHEN game_time + 40 * increment <= 479 THEN 4 WHEN game_time + 40 * increment <= 1499 THEN 3 ELSE 2
        END::BIGINT AS time_control
    FROM time_control_numbers
),
score_table AS (
    SELECT position_key, score_id, search_depth,
        CASE WHEN cp IS NOT NULL THEN cp WHEN mate > 0 THEN 100000 - mate WHEN mate < 0 THEN -100000 - mate
            WHEN split_part(position_key, ' ', 2) = 'w' THEN -100000 ELSE 100000
        END AS cp_score,
        coalesce(nullif(mate, 0), 'Infinity'::DOUBLE) AS mate_in,
        if(wins + draws + losses IS NULL, 0, wins) / 1000 AS winning_chance,
        if(wins + draws + losses IS NULL, 1000, draws) / 1000 AS drawing_chance,
        if(wins + draws + losses IS NULL, 0, losses) / 1000 AS losing_chance
    FROM engine_scores
    WHERE cp IS NOT NULL OR mate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_key ORDER BY search_depth DESC, score_id DESC) = 1
)
