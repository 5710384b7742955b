WITH t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1 AND timestamp IS NOT NULL
),
g AS (SELECT timestamp FROM t WHERE epoch_us(timestamp) % 1800000000 = 0),
n AS (SELECT timestamp, lead(timestamp) OVER (ORDER BY timestamp) AS nxt FROM g)
SELECT timestamp + INTERVAL 30 MINUTE AS gap_start, nxt - INTERVAL 30 MINUTE AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(timestamp)) / 1800000000 - 1 AS BIGINT) AS missing_slots
FROM n WHERE nxt > timestamp + INTERVAL 30 MINUTE
