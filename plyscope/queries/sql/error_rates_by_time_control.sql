SELECT time_control_type, count(*) AS moves,
    nullif(count(*) FILTER (judgement = 'Inaccuracy'), 0) / count(*) AS inaccuracy_rate,
    nullif(count(*) FILTER (judgement = 'Mistake'), 0) / count(*) AS mistake_rate,
    nullif(count(*) FILTER (judgement = 'Blunder'), 0) / count(*) AS blunder_rate
FROM labelled
WHERE time_control >= 2
GROUP BY time_control, time_control_type
HAVING count(judgement) > 0
ORDER BY time_control
