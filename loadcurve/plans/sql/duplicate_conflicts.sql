WITH p AS (
  SELECT DISTINCT record_id, PARSE_INSTANT(horodate) AS timestamp,
         temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
  FROM temperature_records
)
SELECT timestamp, count(*) AS n_records, count(DISTINCT (trl, tnl)) AS n_versions, min(trl) AS min_trl, max(trl) AS max_trl
FROM p WHERE timestamp IS NOT NULL
GROUP BY timestamp
HAVING count(DISTINCT (trl, tnl)) >= 2
