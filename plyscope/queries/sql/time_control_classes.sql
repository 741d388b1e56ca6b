SELECT tag_value, games, time_control,
    ['UNLIMITED', 'STANDARD', 'RAPID', 'BLITZ', 'BULLET'][time_control] AS time_control_type,
    game_time, increment
FROM time_controls
