WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), p1 AS (
  SELECT e.*, f.home_team, f.away_team
  FROM event_history e JOIN fixtures_latest f ON e.match_id = f.match_id
  WHERE e.period = 1
), per_match AS (
  SELECT match_id,
         count(*) FILTER (WHERE team IS NOT NULL) AS team_rows,
         count(*) FILTER (WHERE team = home_team) AS h_rows,
         count(*) FILTER (WHERE team = home_team AND type = 'Shot') AS h_shots,
         coalesce(sum(shot_xg) FILTER (WHERE team = home_team), 0.0) AS h_xg,
         count(*) FILTER (WHERE team = home_team AND type = 'Pass') AS h_passes,
         count(*) FILTER (WHERE team = home_team AND type = 'Pass' AND (pass_outcome IS NULL OR pass_outcome = 'Complete')) AS h_completed,
         count(*) FILTER (WHERE team = home_team AND type = 'Duel') AS h_duels,
         count(*) FILTER (WHERE team = home_team AND type = 'Duel' AND duel_type = 'Tackle') AS h_tackles,
         count(*) FILTER (WHERE team = away_team) AS a_rows,
         count(*) FILTER (WHERE team = away_team AND type = 'Shot') AS a_shots,
         coalesce(sum(shot_xg) FILTER (WHERE team = away_team), 0.0) AS a_xg,
         count(*) FILTER (WHERE team = away_team AND type = 'Pass') AS a_passes,
         count(*) FILTER (WHERE team = away_team AND type = 'Pass' AND (pass_outcome IS NULL OR pass_outcome = 'Complete')) AS a_completed,
         count(*) FILTER (WHERE team = away_team AND type = 'Duel') AS a_duels,
         count(*) FILTER (WHERE team = away_team AND type = 'Duel' AND duel_type = 'Tackle') AS a_tackles
  FROM p1
  GROUP BY match_id
)
SELECT match_id,
       coalesce(100.0 * h_rows / nullif(team_rows, 0), 0.0) AS home_possession_count,
       CAST(h_shots AS DOUBLE) AS home_shots,
       CAST(h_xg AS DOUBLE) AS home_xg,
       CAST(h_passes AS DOUBLE) AS home_passes,
       CAST(h_completed AS DOUBLE) AS home_completed_passes,
       coalesce(CAST(h_completed AS DOUBLE) / nullif(h_passes, 0), 0.0) AS home_pass_completion,
       CAST(h_duels AS DOUBLE) AS home_duels,
       CAST(h_tackles AS DOUBLE) AS home_tackles,
       coalesce(100.0 * a_rows / nullif(team_rows, 0), 0.0) AS away_possession_count,
       CAST(a_shots AS DOUBLE) AS away_shots,
       CAST(a_xg AS DOUBLE) AS away_xg,
       CAST(a_passes AS DOUBLE) AS away_passes,
       CAST(a_completed AS DOUBLE) AS away_completed_passes,
       coalesce(CAST(a_completed AS DOUBLE) / nullif(a_passes, 0), 0.0) AS away_pass_completion,
       CAST(a_duels AS DOUBLE) AS away_duels,
       CAST(a_tackles AS DOUBLE) AS away_tackles
FROM per_match
