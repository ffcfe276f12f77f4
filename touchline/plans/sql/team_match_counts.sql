SELECT team, match_id, count(*) AS events
FROM event_history
GROUP BY team, match_id
