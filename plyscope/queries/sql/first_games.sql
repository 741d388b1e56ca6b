SELECT archive_id, game_offset, row_number() OVER (PARTITION BY archive_id ORDER BY game_offset) - 1 AS game_no,
    coalesce(tag['Site'], '?') AS site
FROM tagged_games
QUALIFY game_no < 64
