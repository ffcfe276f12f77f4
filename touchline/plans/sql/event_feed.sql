SELECT period, "timestamp", type, team, player, shot_xg
FROM event_history
