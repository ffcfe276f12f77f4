SELECT match_id, team, avg(shot_xg) AS avg_xg, count(*) AS event_count,
       CASE WHEN avg(shot_xg) > 0.1 THEN 1.0 ELSE 0.0 END AS label,
       [coalesce(avg(shot_xg), 0.0), CAST(count(*) AS DOUBLE)] AS features
FROM event_history
GROUP BY match_id, team
