WITH batch AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records
          WHERE run_id = (SELECT max(run_id) FROM fetch_runs WHERE dataset = 'temperature' AND source = 'export')) p) r
  WHERE rn = 1
),
m AS (SELECT max(timestamp) AS hwm FROM temperature_store)
SELECT timestamp, trl, tnl FROM temperature_store WHERE (SELECT hwm FROM m) IS NOT NULL
UNION ALL
SELECT timestamp, trl, tnl FROM batch WHERE (SELECT hwm FROM m) IS NULL OR timestamp > (SELECT hwm FROM m)
