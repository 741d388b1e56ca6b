WITH per_game AS (
    SELECT factor, level, count(*) AS n, count(*) FILTER (is_error) AS e,
        sum(n) OVER (PARTITION BY factor, level) AS all_n, sum(e) OVER (PARTITION BY factor, level) AS all_e
    FROM latest, LATERAL (
        VALUES ('time_control', time_control_type), ('rating', category), ('piece', coalesce(piece_type, 'NONE'))
    ) AS levels(factor, level)
    GROUP BY factor, level, game_id, game_offset
)
SELECT factor, level, count(*) AS games, sum(n)::BIGINT AS moves, sum(e)::BIGINT AS errors, errors / moves AS error_rate,
    sqrt(games / nullif(games - 1, 0) * sum(pow(e * all_n - n * all_e, 2))) / pow(moves, 2) AS std_error,
    pow(std_error, 2) / nullif(error_rate * (1 - error_rate) / moves, 0) AS design_effect
FROM per_game
GROUP BY factor, level
