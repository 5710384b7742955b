SELECT timestamp, trl, tnl
FROM (
  SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
  FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
               temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
        FROM temperature_records) parsed
) ranked
WHERE rn = 1
