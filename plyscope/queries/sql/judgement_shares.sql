SELECT time_control_type, category, judgement, moves, total_in_bin, moves / total_in_bin AS share
FROM (SELECT time_control_type, category, judgement, count(*) AS moves FROM labelled GROUP BY ALL)
JOIN (SELECT time_control_type, category, count(*) AS total_in_bin FROM labelled GROUP BY ALL)
    USING (time_control_type, category)
