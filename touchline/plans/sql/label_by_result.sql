WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
)
SELECT match_id, home_score, away_score,
       CASE WHEN home_score > away_score THEN 'home_win'
            WHEN home_score < away_score THEN 'away_win'
            ELSE 'draw' END AS label
FROM fixtures_latest
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
