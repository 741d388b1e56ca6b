SELECT
    CASE WHEN top IS NULL THEN '(2200, inf]' WHEN top = -2000 THEN '(-inf, -2000]'
        ELSE format('({}, {}]', top - 200, top)
    END AS category,
    coalesce(top, 'Infinity'::DOUBLE) AS breakpoint,
    count(*) AS moves
FROM (
    SELECT list_min([edge FOR edge IN range(-2000, 2201, 200) IF white_elo - black_elo <= edge]) AS top
    FROM silver_moves
)
GROUP BY top
ORDER BY breakpoint
