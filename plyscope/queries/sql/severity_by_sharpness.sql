SELECT bin, bin_center, moves,
    inaccuracies / greatest(moves, 1) AS inaccuracy_rate,
    mistakes / greatest(moves, 1) AS mistake_rate,
    blunders / greatest(moves, 1) AS blunder_rate
FROM histograms
WHERE report = 'severity_by_sharpness'
