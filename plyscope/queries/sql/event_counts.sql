SELECT coalesce(tag['Event'], '?') AS event, count(*) AS games, count(DISTINCT archive_id) AS archives
FROM tagged_games
GROUP BY ALL
