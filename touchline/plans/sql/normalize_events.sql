SELECT id, match_id,
       CASE WHEN lower(CAST(duration AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE duration END AS duration,
       CASE WHEN lower(CAST(pass_length AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pass_length END AS pass_length,
       CASE WHEN lower(CAST(shot_xg AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE shot_xg END AS shot_xg,
       location
FROM provider_events
