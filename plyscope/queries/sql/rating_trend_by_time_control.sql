SELECT time_control_type, count(*) AS moves, avg(player_elo) AS mean_elo, avg(is_error::INT) AS error_rate,
    100 * covar_pop(is_error::INT, player_elo) / nullif(var_pop(player_elo), 0) AS slope_per_100
FROM latest
WHERE player_elo > 0
GROUP BY time_control_type
