WITH placed AS (
    SELECT least(9, floor(10 * ratio)) AS r, least(9, floor(10 * total_chance)) AS s, judgement
    FROM (SELECT *, (start_clock + increment - clock) / nullif(start_clock + increment, 0) AS ratio FROM sequenced)
    WHERE ratio BETWEEN 0 AND 1 AND total_chance BETWEEN 0 AND 1
)
SELECT (cell // 10)::INT AS ratio_bin, (cell % 10)::INT AS sharpness_bin,
    count(r) AS moves, count(judgement) AS errors, count(judgement) / greatest(count(r), 1) AS error_rate
FROM range(100) AS cells(cell) LEFT JOIN placed ON cell = 10 * r + s
GROUP BY cell
