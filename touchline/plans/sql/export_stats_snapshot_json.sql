SELECT team,
       count(*) AS event_count,
       avg(shot_xg) AS avg_xg,
       CAST(count(*) FILTER (WHERE pass_outcome IS NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE type = 'Pass'), 0) AS pass_completion_rate,
       CAST(count(*) FILTER (WHERE type = 'Pass' AND (pass_outcome IS NULL OR pass_outcome = 'Complete')) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE type = 'Pass'), 0) AS pass_accuracy
FROM event_history
GROUP BY team
