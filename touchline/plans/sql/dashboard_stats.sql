SELECT team,
       count(*) AS touches,
       count(DISTINCT player) AS players_active,
       avg(pass_length) FILTER (WHERE type = 'Pass') AS avg_pass_length,
       count(*) FILTER (WHERE type = 'Shot') AS shots,
       coalesce(sum(shot_xg), 0.0) AS xg_total,
       avg(shot_xg) AS xg_avg
FROM event_history
GROUP BY team
