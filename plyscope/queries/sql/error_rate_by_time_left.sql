SELECT time_control_type, greatest(0, least(9, floor((10 * start_clock) / game_time)))::INT AS decile,
    count(*) AS moves, count(judgement) AS errors, count(judgement) / count(*) AS error_rate
FROM sequenced
WHERE start_clock IS NOT NULL AND game_time > 0
GROUP BY ALL
