WITH at_depth AS (
    SELECT position_key, search_depth,
        CASE WHEN cp IS NOT NULL THEN cp WHEN mate > 0 THEN 100000 - mate WHEN mate < 0 THEN -100000 - mate
            WHEN split_part(position_key, ' ', 2) = 'w' THEN -100000 ELSE 100000
        END AS cp_score,
        2 / (1 + exp(-0.00368208e0 * cp_score)) - 1 AS chance
    FROM engine_scores
    WHERE cp IS NOT NULL OR mate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_key, search_depth ORDER BY score_id DESC) = 1
),
gaps AS (
    SELECT shallow.search_depth AS shallow_depth, deep.search_depth AS deep_depth,
        abs(deep.chance - shallow.chance) AS gap
    FROM at_depth shallow JOIN at_depth deep USING (position_key)
    WHERE shallow.search_depth < deep.search_depth
)
SELECT shallow_depth, deep_depth, count(*) AS positions, avg(gap) AS mean_gap, max(gap) AS max_gap,
    count(*) FILTER (gap >= 0.1e0 AND gap < 0.2e0) AS inaccuracy_gaps,
    count(*) FILTER (gap >= 0.2e0 AND gap < 0.3e0) AS mistake_gaps,
    count(*) FILTER (gap >= 0.3e0) AS blunder_gaps,
    (inaccuracy_gaps + mistake_gaps + blunder_gaps) / positions AS unstable_share
FROM gaps
GROUP BY shallow_depth, deep_depth
