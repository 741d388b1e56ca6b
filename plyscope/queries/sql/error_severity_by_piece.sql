SELECT piece_type, count(*) AS errors,
    count(*) FILTER (judgement = 'Inaccuracy') / count(*) AS inaccuracy_share,
    count(*) FILTER (judgement = 'Mistake') / count(*) AS mistake_share,
    count(*) FILTER (judgement = 'Blunder') / count(*) AS blunder_share,
    avg(swing) AS mean_swing, median(swing) AS median_swing
FROM latest
WHERE is_error AND piece_type IS NOT NULL
GROUP BY piece_type
