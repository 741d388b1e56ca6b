SELECT result_text, CASE result_text WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 ELSE 0 END::BIGINT AS result,
    count(*) AS games, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT coalesce(tag['Result'], '*') AS result_text FROM tagged_games)
GROUP BY result_text
