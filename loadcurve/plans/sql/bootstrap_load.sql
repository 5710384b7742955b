WITH batch AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records
          WHERE run_id = (SELECT min(run_id) FROM fetch_runs WHERE dataset = 'temperature' AND source = 'export')) p) r
  WHERE rn = 1
)
SELECT * FROM batch
