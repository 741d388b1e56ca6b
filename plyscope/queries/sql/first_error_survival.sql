WITH sides AS (
    SELECT time_control_type, bool_or(is_error) AS erred,
        coalesce(min(fullmove_number) FILTER (is_error), max(fullmove_number)) AS ending
    FROM latest
    GROUP BY time_control_type, game_id, game_offset, turn
),
steps AS (
    SELECT time_control_type, ending, first_errors,
        (SELECT count(*) FROM sides WHERE time_control_type = e.time_control_type AND ending >= e.ending) AS at_risk
    FROM (SELECT time_control_type, ending, count(*) AS first_errors FROM sides WHERE erred GROUP BY ALL) AS e
)
SELECT time_control_type, ending AS fullmove_number, at_risk, first_errors,
    product(1 - first_errors / at_risk) OVER (PARTITION BY time_control_type ORDER BY ending) AS survival
FROM steps
