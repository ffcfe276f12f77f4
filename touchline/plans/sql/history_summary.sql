SELECT count(*) AS events,
       count(DISTINCT match_id) + max(CASE WHEN match_id IS NULL THEN 1 ELSE 0 END) AS matches,
       count(DISTINCT team) + max(CASE WHEN team IS NULL THEN 1 ELSE 0 END) AS teams
FROM event_history
