WITH t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1 AND timestamp IS NOT NULL
)
SELECT a.timestamp, a.trl, avg(b.trl) AS trl_24h, count(*) AS n_24h
FROM t a JOIN t b ON b.timestamp > a.timestamp - INTERVAL 24 HOUR AND b.timestamp <= a.timestamp
GROUP BY a.timestamp, a.trl
