SELECT i::INT AS tensor_index,
    'PNBRQKpnbrqk'[i // 64 + 1] AS piece,
    'abcdefgh'[i % 8 + 1] || (i % 64 // 8 + 1) AS square,
    count(one) AS moves,
    count(judgement) AS errors,
    count(one) / nullif((SELECT count(*) FROM silver_moves), 0) AS occupancy,
    count(judgement) / nullif(count(one), 0) AS error_rate
FROM range(768) AS indexes(i)
LEFT JOIN (SELECT unnest(ones) AS one, judgement FROM labelled JOIN board_ones USING (board_fen)) ON one = i
GROUP BY i
