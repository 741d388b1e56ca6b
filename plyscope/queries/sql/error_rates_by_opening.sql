SELECT eco, count(DISTINCT (game_id, game_offset)) AS games, count(*) AS moves,
    count(*) FILTER (judgement = 'Inaccuracy') / count(*) AS inaccuracy_rate,
    count(*) FILTER (judgement = 'Mistake') / count(*) AS mistake_rate,
    count(*) FILTER (judgement = 'Blunder') / count(*) AS blunder_rate
FROM latest
GROUP BY eco
