SELECT bin, moves, errors
FROM histograms
WHERE report = 'error_rate_by_think_time'
