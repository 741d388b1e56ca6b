SELECT time_control_type, category,
    coalesce(rating_edge, 'Infinity'::DOUBLE) AS breakpoint,
    coalesce(rating_edge, max(rating_edge) OVER (PARTITION BY time_control_type) + 200)::DOUBLE AS plot_edge,
    count(*) AS moves,
    nullif(count(*) FILTER (judgement IS NULL), 0) / count(*) AS no_error_rate,
    nullif(count(*) FILTER (judgement = 'Inaccuracy'), 0) / count(*) AS inaccuracy_rate,
    nullif(count(*) FILTER (judgement = 'Mistake'), 0) / count(*) AS mistake_rate,
    nullif(count(*) FILTER (judgement = 'Blunder'), 0) / count(*) AS blunder_rate
FROM labelled
GROUP BY time_control, time_control_type, category, rating_edge
ORDER BY time_control, breakpoint
