SELECT match_id, team, avg(shot_xg) AS avg_xg, count(*) AS event_count
FROM event_history
GROUP BY match_id, team
