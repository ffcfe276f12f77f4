SELECT id, "index", period, "timestamp", "minute", "second", type, possession, possession_team, play_pattern,
       team, player, "position", location, duration, under_pressure, match_id, pass_outcome, shot_xg,
       shot_outcome, pass_length, duel_type
FROM event_history
WHERE match_id IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY match_id, id
  ORDER BY (CASE WHEN "index" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN period IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "minute" IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN "second" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN type IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN possession IS NULL THEN 1 ELSE 0 END) + (CASE WHEN possession_team IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN play_pattern IS NULL THEN 1 ELSE 0 END) + (CASE WHEN team IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "position" IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN location IS NULL THEN 1 ELSE 0 END) + (CASE WHEN duration IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN under_pressure IS NULL THEN 1 ELSE 0 END) + (CASE WHEN pass_outcome IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN shot_xg IS NULL THEN 1 ELSE 0 END) + (CASE WHEN shot_outcome IS NULL THEN 1 ELSE 0 END)
         + (CASE WHEN pass_length IS NULL THEN 1 ELSE 0 END) + (CASE WHEN duel_type IS NULL THEN 1 ELSE 0 END)
) = 1
