SELECT *, moves / sum(moves) OVER (PARTITION BY time_control_type) AS share
FROM (
    SELECT time_control_type, coalesce(judgement, 'None') AS judgement,
        CASE WHEN fall >= 0.3e0 THEN 'Blunder' WHEN fall >= 0.2e0 THEN 'Mistake' WHEN fall >= 0.1e0 THEN 'Inaccuracy'
            ELSE 'None'
        END AS drop_judgement,
        coalesce(if(turn, eval_delta > 0, eval_delta < 0), false) AS mover_gained,
        count(*) AS moves
    FROM (SELECT *, if(turn, chance_before - chance_after, chance_after - chance_before) / 2 AS fall FROM latest)
    GROUP BY ALL
)
