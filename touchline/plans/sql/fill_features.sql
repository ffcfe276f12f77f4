SELECT match_id, team, coalesce(avg(shot_xg), 0.0) AS avg_xg, count(*) AS event_count
FROM event_history
GROUP BY match_id, team
