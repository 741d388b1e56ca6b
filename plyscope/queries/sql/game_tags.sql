SELECT archive_id, game_offset, tag_name, tag_value
FROM tags
