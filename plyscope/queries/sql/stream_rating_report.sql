SELECT time_control_type, category, count(*) AS moves,
    count(*) FILTER (judgement = 'Inaccuracy') AS inaccuracies,
    count(*) FILTER (judgement = 'Mistake') AS mistakes,
    count(*) FILTER (judgement = 'Blunder') AS blunders
FROM latest
GROUP BY ALL
