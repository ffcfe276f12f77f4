SELECT match_id, shots, events, CAST(shots AS DOUBLE) / events AS shot_rate
FROM (
  SELECT match_id, count(*) FILTER (WHERE type = 'Shot') AS shots, count(*) AS events
  FROM event_history
  WHERE match_id IS NOT NULL
  GROUP BY match_id
)
WHERE CAST(shots AS DOUBLE) / events > 0.15
