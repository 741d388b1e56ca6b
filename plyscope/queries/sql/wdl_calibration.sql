SELECT time_control_type, least(round(1000 * winning_chance)::INT // 100, 9) AS decile,
    count(*) AS moves,
    avg(winning_chance) AS mean_chance,
    avg((result = 1)::INT) AS white_win_rate,
    avg(pow(winning_chance - (result = 1)::INT, 2)) AS brier
FROM latest
GROUP BY ALL
