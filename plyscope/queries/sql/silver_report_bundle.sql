SELECT report, bucket, count(*) AS moves,
    count(*) FILTER (judgement = 'Inaccuracy') AS inaccuracies,
    count(*) FILTER (judgement = 'Mistake') AS mistakes,
    count(*) FILTER (judgement = 'Blunder') AS blunders
FROM (
    SELECT 'error_rates_by_rating' AS report, time_control_type || ' ' || category AS bucket, judgement FROM labelled
    UNION ALL SELECT 'error_rates_by_time_control', time_control_type, judgement FROM labelled
    UNION ALL SELECT 'inaccuracy_rate_by_piece', coalesce(piece_type, 'NONE'), judgement FROM labelled
)
GROUP BY ALL
UNION ALL
SELECT report, bin::VARCHAR, moves, inaccuracies, mistakes, blunders FROM histograms WHERE moves > 0
