SELECT match_id, id, "index",
       CAST(row_number() OVER (PARTITION BY match_id ORDER BY "index" ASC NULLS LAST, id ASC NULLS LAST) AS INTEGER) AS seq
FROM provider_events
