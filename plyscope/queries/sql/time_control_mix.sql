SELECT time_control, time_control_type, count(*) AS moves,
    100 * count(*) / (SELECT count(*) FROM silver_moves) AS percentage
FROM labelled
GROUP BY time_control, time_control_type
