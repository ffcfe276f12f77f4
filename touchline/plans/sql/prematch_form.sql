WITH deduped AS (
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
), fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), sides AS (
  SELECT match_id, match_date, home_team AS team, true AS is_home FROM fixtures_latest
  UNION ALL SELECT match_id, match_date, away_team, false FROM fixtures_latest
), known AS (
  SELECT s.match_id, s.match_date AS day, f.*  EXCLUDE (match_id), f.match_id AS other
  FROM (SELECT DISTINCT match_id, match_date FROM fixtures_latest) s JOIN fixtures f
    ON f.match_id <> s.match_id AND f.last_updated < s.match_date
  QUALIFY row_number() OVER (PARTITION BY s.match_id, f.match_id ORDER BY f.last_updated DESC) = 1
), form AS (
  SELECT s.match_id, s.team, k.other, CASE WHEN s.team = k.home_team THEN k.away_team ELSE k.home_team END AS opponent,
         CASE WHEN s.team = k.home_team THEN k.home_score ELSE k.away_score END AS scored,
         CASE WHEN s.team = k.home_team THEN k.away_score ELSE k.home_score END AS conceded
  FROM sides s JOIN known k ON s.match_id = k.match_id AND s.team IN (k.home_team, k.away_team)
  WHERE k.match_date < k.day AND k.home_score IS NOT NULL AND k.away_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.match_id, s.team ORDER BY k.match_date DESC, k.other DESC) <= 5
), results AS (
  SELECT match_id, team, scored, conceded,
         EXISTS (SELECT 1 FROM deduped d WHERE d.match_id = form.other) AS archived,
         (SELECT sum(shot_xg) FROM deduped d WHERE d.match_id = form.other AND d.team = form.team) AS xg,
         (SELECT sum(shot_xg) FROM deduped d WHERE d.match_id = form.other AND d.team = form.opponent) AS xg_other
  FROM form
)
SELECT s.match_id, s.team, s.is_home, count(r.match_id) AS matches,
       coalesce(sum(CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END) FILTER (r.match_id IS NOT NULL), 0) AS points,
       coalesce(sum(scored), 0) AS goals_for, coalesce(sum(conceded), 0) AS goals_against,
       count(*) FILTER (archived) AS xg_matches, coalesce(sum(xg), 0) AS xg_for, coalesce(sum(xg_other), 0) AS xg_against
FROM sides s LEFT JOIN results r ON s.match_id = r.match_id AND s.team = r.team
GROUP BY ALL
