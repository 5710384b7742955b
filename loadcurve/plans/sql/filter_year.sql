SELECT * FROM (
  SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
         temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
  FROM temperature_records
) parsed
WHERE timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp < TIMESTAMP '2025-01-01 00:00:00'
