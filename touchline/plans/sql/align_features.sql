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
  SELECT match_id, team_name,
         arg_max(possession_percentage, window_start) AS possession_percentage,
         arg_max(total_xg, window_start) FILTER (WHERE shots_count > 0) AS total_xg,
         arg_max(shots_count, window_start) FILTER (WHERE shots_count > 0) AS shots_count,
         arg_max(total_passes, window_start) FILTER (WHERE total_passes > 0) AS total_passes,
         arg_max(completed_passes, window_start) FILTER (WHERE total_passes > 0) AS completed_passes,
         arg_max(pass_completion_pct, window_start) FILTER (WHERE total_passes > 0) AS pass_completion_pct
  FROM window_tables
  GROUP BY match_id, team_name
), firsts AS (
  SELECT match_id, team_name, min(window_start) AS first_ws FROM window_tables GROUP BY match_id, team_name
), unlisted AS (
  SELECT match_id,
         max(team_name) FILTER (WHERE side = 1) AS home_team,
         max(team_name) FILTER (WHERE side = 2) AS away_team
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY first_ws, team_name) AS side
        FROM firsts WHERE match_id NOT IN (SELECT match_id FROM fixtures_latest))
  GROUP BY match_id
  HAVING max(team_name) FILTER (WHERE side = 2) IS NOT NULL
), sides AS (
  SELECT match_id, home_team, away_team FROM fixtures_latest
  UNION ALL
  SELECT match_id, home_team, away_team FROM unlisted
)
SELECT s.match_id,
       coalesce(h.possession_percentage, 0.0) AS home_possession_count,
       CAST(coalesce(h.shots_count, 0) AS DOUBLE) AS home_shots,
       coalesce(h.total_xg, 0.0) AS home_xg,
       CAST(coalesce(h.total_passes, 0) AS DOUBLE) AS home_passes,
       CAST(coalesce(h.completed_passes, 0) AS DOUBLE) AS home_completed_passes,
       coalesce(h.pass_completion_pct / 100.0, 0.0) AS home_pass_completion,
       0.0 AS home_duels,
       0.0 AS home_tackles,
       coalesce(a.possession_percentage, 0.0) AS away_possession_count,
       CAST(coalesce(a.shots_count, 0) AS DOUBLE) AS away_shots,
       coalesce(a.total_xg, 0.0) AS away_xg,
       CAST(coalesce(a.total_passes, 0) AS DOUBLE) AS away_passes,
       CAST(coalesce(a.completed_passes, 0) AS DOUBLE) AS away_completed_passes,
       coalesce(a.pass_completion_pct / 100.0, 0.0) AS away_pass_completion,
       0.0 AS away_duels,
       0.0 AS away_tackles
FROM sides s
JOIN latest h ON h.match_id = s.match_id AND h.team_name = s.home_team
JOIN latest a ON a.match_id = s.match_id AND a.team_name = s.away_team
