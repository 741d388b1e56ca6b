WITH boards AS (
    SELECT board_before, turn, count(*) AS moves, count(judgement) AS errors, count(judgement) / count(*) AS error_rate
    FROM sequenced
    WHERE board_before IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
),
common AS (
    SELECT board_before, turn, first(move ORDER BY times DESC, move) AS common_error
    FROM (SELECT board_before, turn, move, count(*) AS times FROM sequenced WHERE is_error GROUP BY ALL)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY errors DESC, moves, board_before, turn)::INT AS place, *
FROM boards LEFT JOIN common USING (board_before, turn)
QUALIFY place <= 100
ORDER BY place
