SELECT CAST(row_number() OVER (ORDER BY match_id ASC NULLS LAST, "index" ASC NULLS LAST, id ASC NULLS LAST) AS INTEGER) AS pos,
       id, "index", period, "timestamp", "minute", "second", type, possession, possession_team, play_pattern,
       team, player, "position", location, duration, under_pressure, match_id, pass_outcome, shot_xg,
       shot_outcome, pass_length, duel_type
FROM event_history
ORDER BY match_id ASC NULLS LAST, "index" ASC NULLS LAST, id ASC NULLS LAST
LIMIT 5
