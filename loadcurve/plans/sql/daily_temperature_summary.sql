WITH t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1 AND timestamp IS NOT NULL
)
SELECT CAST(timestamp AS DATE) AS day, min(trl) AS trl_min, max(trl) AS trl_max, avg(trl) AS trl_mean,
       avg(tnl) AS tnl_mean, avg(trl) - avg(tnl) AS anomaly, count(*) AS n_readings
FROM t GROUP BY 1
