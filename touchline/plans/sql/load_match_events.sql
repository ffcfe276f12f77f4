WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
)
SELECT id, "index", period, type, team, location, shot_xg, match_id
FROM provider_events
WHERE match_id IN (SELECT match_id FROM fixtures_latest WHERE competition_id = 7 AND season_id = 303)
