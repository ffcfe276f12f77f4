SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, type ASC NULLS LAST) AS INTEGER) AS rank,
       type, count(*) AS events
FROM event_history
GROUP BY type
