SELECT match_id, competition_id, season_id, match_date, kickoff, home_team, away_team, home_score, away_score,
       match_status, match_week, competition_stage, stadium, referee, last_updated
FROM fixtures
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
