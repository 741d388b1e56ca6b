SELECT archive_id, game_offset,
    string_split(coalesce(tag['Site'], '?'), '/')[-1] AS game_id,
    coalesce(tag['Site'], '?') AS site,
    try_cast(regexp_extract(coalesce(tag['WhiteElo'], '0'), '^[+-]?\d{1,18}$') AS BIGINT) AS white_elo,
    try_cast(regexp_extract(coalesce(tag['BlackElo'], '0'), '^[+-]?\d{1,18}$') AS BIGINT) AS black_elo,
    try_cast(regexp_extract(coalesce(tag['WhiteRatingDiff'], '0'), '^[+-]?\d{1,18}$') AS BIGINT) AS white_rating_diff,
    try_cast(regexp_extract(coalesce(tag['BlackRatingDiff'], '0'), '^[+-]?\d{1,18}$') AS BIGINT) AS black_rating_diff,
    coalesce(tag['ECO'], '') AS eco,
    time_control, game_time, increment,
    CASE tag['Result'] WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 ELSE 0 END::BIGINT AS result,
    coalesce(tag['Termination'], '') AS termination
FROM tagged_games JOIN time_controls ON tag_value = coalesce(tag['TimeControl'], '')
