SELECT match_id, team,
       count(*) AS possession_count,
       coalesce(avg(shot_xg), 0.0) AS xg_avg,
       coalesce(CAST(count(*) FILTER (WHERE type = 'Pass' AND (pass_outcome IS NULL OR pass_outcome = 'Complete')) AS DOUBLE)
                / nullif(count(*) FILTER (WHERE type = 'Pass'), 0), 0.0) AS pass_completion_rate
FROM event_history
WHERE match_id IS NOT NULL AND team IS NOT NULL
GROUP BY match_id, team
