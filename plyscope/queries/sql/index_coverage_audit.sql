WITH archives AS (
    SELECT archive_id, coalesce(starts, []) AS starts, coalesce(listed, []) AS listed
    FROM (SELECT archive_id, list(game_offset ORDER BY game_offset) AS starts FROM games GROUP BY archive_id)
    FULL JOIN (SELECT archive_id, list(game_offset ORDER BY entry_no) AS listed FROM offset_index GROUP BY archive_id)
        USING (archive_id)
)
SELECT archive_id, len(starts) AS games, len(listed) AS entries,
    len([x FOR x IN starts IF NOT list_contains(listed, x)]) AS unindexed_games,
    len([x FOR x IN listed IF NOT list_contains(starts, x)]) AS dangling_entries,
    len(listed) - len(list_distinct(listed)) AS repeated_entries,
    starts = listed AS usable
FROM archives
