SELECT piece_type, count(*) AS moves, count(*) FILTER (judgement = 'Inaccuracy') / count(*) AS inaccuracy_rate
FROM labelled
GROUP BY piece_moved, piece_type
HAVING inaccuracy_rate > 0
ORDER BY piece_moved NULLS FIRST
