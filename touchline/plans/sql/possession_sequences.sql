SELECT match_id, period, possession, possession_team AS team,
       count(DISTINCT id) AS events,
       count(DISTINCT id) FILTER (type = 'Pass' AND team = possession_team) AS passes,
       count(DISTINCT id) FILTER (type = 'Shot' AND team = possession_team) AS shots,
       coalesce(bool_or(type = 'Shot' AND team = possession_team AND shot_outcome = 'Goal'), false) AS goal,
       min(60 * minute + second) AS start_second,
       max(60 * minute + second) AS end_second,
       max(60 * minute + second) - min(60 * minute + second) AS seconds
FROM event_history
WHERE match_id IS NOT NULL AND id IS NOT NULL AND period IS NOT NULL AND possession IS NOT NULL AND possession_team IS NOT NULL
GROUP BY ALL
