WITH steps AS (
    SELECT *, coalesce(game_offset > lag(game_offset) OVER (PARTITION BY archive_id ORDER BY entry_no), true) AS rises
    FROM offset_index
)
SELECT archive_id, count(*) AS entries, count(*) FILTER (valid) AS valid_entries,
    count(*) FILTER (NOT valid) AS dropped_entries, arg_max(game_offset, entry_no) FILTER (valid) AS last_valid_offset
FROM (SELECT *, bool_and(rises) OVER (PARTITION BY archive_id ORDER BY entry_no) AS valid FROM steps)
GROUP BY archive_id
