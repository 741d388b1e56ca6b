SELECT *, moves / sum(moves) OVER (PARTITION BY time_control_type, previous_judgement) AS share
FROM (
    SELECT time_control_type, coalesce(previous_judgement, 'None') AS previous_judgement,
        coalesce(judgement, 'None') AS judgement, count(*) AS moves
    FROM sequenced
    WHERE previous_ply IS NOT NULL
    GROUP BY ALL
)
