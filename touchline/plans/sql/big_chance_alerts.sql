SELECT match_id, "index", id, team, player, shot_xg AS xg
FROM event_history
WHERE match_id IS NOT NULL AND shot_xg > 0.8 AND NOT isnan(shot_xg)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY shot_xg DESC, "index" ASC NULLS LAST, id ASC NULLS LAST) = 1
