WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), teams AS (
  SELECT DISTINCT match_id, team FROM event_history
  WHERE match_id IS NOT NULL AND team IS NOT NULL
    AND match_id NOT IN (SELECT match_id FROM fixtures_latest)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY team) AS side FROM teams
)
SELECT match_id, home_team, away_team FROM fixtures_latest
UNION ALL
SELECT match_id, max(team) FILTER (WHERE side = 1), max(team) FILTER (WHERE side = 2)
FROM ranked GROUP BY match_id HAVING count(*) FILTER (WHERE side = 2) > 0
