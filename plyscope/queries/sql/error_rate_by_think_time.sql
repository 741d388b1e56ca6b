SELECT bin, bin_center, moves, errors, errors / greatest(moves, 1) AS error_rate
FROM histograms
WHERE report = 'error_rate_by_think_time'
