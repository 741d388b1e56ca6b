SELECT column_name, count(x) AS value_count, count(present) - count(x) AS null_count,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    list(x ORDER BY x)[(count(x) - 1 + 2) // 4 + 1] AS q25,
    list(x ORDER BY x)[(2 * (count(x) - 1) + 2) // 4 + 1] AS q50,
    list(x ORDER BY x)[(3 * (count(x) - 1) + 2) // 4 + 1] AS q75,
    max(x) AS max_value
FROM (VALUES ('fullmove_number'), ('cp_score'), ('eval_delta'), ('player_elo')) AS described(column_name)
LEFT JOIN (
    SELECT column_name, x, true AS present
    FROM labelled UNPIVOT INCLUDE NULLS (x FOR column_name IN (fullmove_number, cp_score, eval_delta, player_elo))
) USING (column_name)
GROUP BY column_name
