WITH m AS (SELECT max(timestamp) AS hwm FROM coefficient_store),
c AS (SELECT hwm, CAST(CAST(hwm AS DATE) - INTERVAL 7 DAY AS TIMESTAMP) AS cutoff FROM m)
SELECT hwm AS high_water_mark, cutoff,
       (SELECT count(*) FROM coefficient_store s WHERE s.timestamp >= c.cutoff) AS rows_in_window
FROM c
