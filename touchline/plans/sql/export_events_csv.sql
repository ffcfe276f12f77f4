SELECT id, "index", period, "timestamp", "minute", "second", type, possession, possession_team, play_pattern,
       team, player, "position", location, duration, under_pressure, match_id, pass_outcome, shot_xg,
       shot_outcome, pass_length, duel_type
FROM event_history
