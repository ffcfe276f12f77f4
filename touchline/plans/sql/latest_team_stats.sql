WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), clocked AS (
  SELECT e.*, f.kickoff,
         CASE WHEN regexp_full_match(e."timestamp", '(\d{2}):(\d{2}):(\d{2})\.(\d{3})')
              THEN ((CAST(regexp_extract(e."timestamp", '^(\d{2})', 1) AS BIGINT) * 60
                     + CAST(regexp_extract(e."timestamp", '^\d{2}:(\d{2})', 1) AS BIGINT)) * 60
                     + CAST(regexp_extract(e."timestamp", '^\d{2}:\d{2}:(\d{2})', 1) AS BIGINT)) * 1000000
                   + CAST(regexp_extract(e."timestamp", '\.(\d{3})$', 1) AS BIGINT) * 1000
         END AS clock_us
  FROM event_history e JOIN fixtures_latest f ON e.match_id = f.match_id
), timed AS (
  SELECT *, kickoff + to_microseconds((CAST(period AS BIGINT) - 1) * 3600000000 + clock_us) AS event_time
  FROM clocked
), bucketed AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start
  FROM timed
  WHERE event_time IS NOT NULL AND team IS NOT NULL
), per_team AS (
  SELECT match_id, team AS team_name, window_start,
         count(*) AS n,
         coalesce(sum(shot_xg) FILTER (WHERE type = 'Shot'), 0.0) AS total_xg,
         avg(shot_xg) FILTER (WHERE type = 'Shot') AS avg_xg,
         count(*) FILTER (WHERE type = 'Shot') AS shots_count,
         count(*) FILTER (WHERE type = 'Pass') AS total_passes,
         count(*) FILTER (WHERE type = 'Pass' AND (pass_outcome IS NULL OR pass_outcome = 'Complete')) AS completed_passes
  FROM bucketed
  GROUP BY match_id, team, window_start
), window_tables AS (
  SELECT match_id, team_name, window_start,
         100.0 * n / sum(n) OVER (PARTITION BY match_id, window_start) AS possession_percentage,
         total_xg, avg_xg, shots_count, total_passes, completed_passes,
         100.0 * completed_passes / nullif(total_passes, 0) AS pass_completion_pct
  FROM per_team
)
, latest AS (
  SELECT p.match_id, p.team_name,
         arg_max(p.possession_percentage, p.window_start) AS possession_percentage,
         arg_max(p.total_xg, p.window_start) FILTER (WHERE p.shots_count > 0) AS total_xg,
         arg_max(p.shots_count, p.window_start) FILTER (WHERE p.shots_count > 0) AS shots_count,
         arg_max(p.total_passes, p.window_start) FILTER (WHERE p.total_passes > 0) AS total_passes,
         arg_max(p.completed_passes, p.window_start) FILTER (WHERE p.total_passes > 0) AS completed_passes,
         arg_max(p.pass_completion_pct, p.window_start) FILTER (WHERE p.total_passes > 0) AS pass_completion_pct
  FROM window_tables p
  GROUP BY p.match_id, p.team_name
)
SELECT * FROM latest
