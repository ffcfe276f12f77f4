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
), played AS (
  SELECT d.*, home_team, away_team, team = home_team AS home,
         coalesce(type = 'Own Goal For' OR (type = 'Shot' AND shot_outcome = 'Goal'), false) AS is_goal
  FROM deduped d JOIN fixtures_latest USING (match_id)
  WHERE "index" IS NOT NULL AND team IN (home_team, away_team)
), scored AS (
  SELECT *, coalesce(sum(CASE WHEN NOT is_goal THEN 0 WHEN home THEN 1 ELSE -1 END) OVER (
    PARTITION BY match_id ORDER BY "index" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lead
  FROM played
), seen AS (
  SELECT home_team AS viewer, sign(lead) AS state, * FROM scored
  UNION ALL SELECT away_team, -sign(lead), * FROM scored
)
SELECT viewer AS team, CASE state WHEN 1 THEN 'leading' WHEN 0 THEN 'level' ELSE 'trailing' END AS state,
       count(DISTINCT match_id) FILTER (team = viewer) AS matches,
       count(*) FILTER (team = viewer) AS events,
       100.0 * count(*) FILTER (team = viewer) / count(*) AS event_share,
       count(*) FILTER (team = viewer AND type = 'Shot') AS shots,
       count(*) FILTER (team = viewer AND is_goal) AS goals,
       coalesce(sum(shot_xg) FILTER (team = viewer), 0) AS xg
FROM seen GROUP BY viewer, seen.state HAVING count(*) FILTER (team = viewer) > 0
