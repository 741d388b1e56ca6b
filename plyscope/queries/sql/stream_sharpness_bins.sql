SELECT bin, moves, inaccuracies, mistakes, blunders
FROM histograms
WHERE report = 'severity_by_sharpness'
