WITH fixtures_latest AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), clocked AS (
  SELECT e.match_id, e.id, e."index", e.period, f.kickoff,
         CASE WHEN regexp_full_match(e."timestamp", '(\d{2}):(\d{2}):(\d{2})\.(\d{3})')
              THEN ((CAST(regexp_extract(e."timestamp", '^(\d{2})', 1) AS BIGINT) * 60
                     + CAST(regexp_extract(e."timestamp", '^\d{2}:(\d{2})', 1) AS BIGINT)) * 60
                     + CAST(regexp_extract(e."timestamp", '^\d{2}:\d{2}:(\d{2})', 1) AS BIGINT)) * 1000000
                   + CAST(regexp_extract(e."timestamp", '\.(\d{3})$', 1) AS BIGINT) * 1000
         END AS clock_us
  FROM event_history e LEFT JOIN fixtures_latest f ON e.match_id = f.match_id
)
SELECT match_id, id, "index",
       kickoff + to_microseconds((CAST(period AS BIGINT) - 1) * 3600000000 + clock_us) AS event_time
FROM clocked
