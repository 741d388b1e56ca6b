WITH offsets AS (
    SELECT archive_id, true AS saved,
        CASE WHEN json_type(document, '$.max_offset') IN ('BIGINT', 'UBIGINT') THEN (document ->> 'max_offset')::BIGINT
        END AS checkpoint_offset
    FROM (SELECT archive_id, try_cast(payload AS JSON) AS document FROM ingest_checkpoints)
)
SELECT archive_id, game_offset,
    CASE WHEN checkpoint_offset IS NOT NULL THEN 'valid' WHEN saved THEN 'corrupt' ELSE 'missing'
    END AS checkpoint_state,
    checkpoint_offset
FROM games LEFT JOIN offsets USING (archive_id)
WHERE checkpoint_offset IS NULL OR game_offset > checkpoint_offset
