SELECT time_control_type, balance, count(*) AS games,
    count(*) FILTER (result = 1) AS white_wins,
    count(*) FILTER (result = -1) AS black_wins,
    count(*) FILTER (result NOT IN (1, -1)) AS undecided
FROM (
    SELECT arg_min(time_control_type, ply) AS time_control_type, arg_min(result, ply) AS result,
        count(judgement) FILTER (turn) - count(judgement) FILTER (NOT turn) AS balance
    FROM latest
    GROUP BY game_id, game_offset
)
GROUP BY ALL
