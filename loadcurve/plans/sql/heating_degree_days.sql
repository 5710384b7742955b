WITH t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1 AND timestamp IS NOT NULL
)
SELECT day, trl_mean, greatest(0.0, 18.0 - trl_mean) AS hdd, greatest(0.0, trl_mean - 22.0) AS cdd
FROM (SELECT CAST(timestamp AS DATE) AS day, avg(trl) AS trl_mean FROM t GROUP BY 1) d
WHERE trl_mean IS NOT NULL
