WITH batch AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, sous_profil, coefficient_ajuste AS cp
          FROM coefficient_records
          WHERE run_id = (SELECT max(run_id) FROM fetch_runs WHERE dataset = 'coefficient' AND source = 'export')) p) r
  WHERE rn = 1
),
m AS (SELECT max(timestamp) AS hwm, CAST(CAST(max(timestamp) AS DATE) - INTERVAL 7 DAY AS TIMESTAMP) AS cutoff FROM coefficient_store),
kept AS (SELECT * FROM batch WHERE timestamp >= (SELECT cutoff FROM m))
SELECT s.timestamp, s.sous_profil, s.cp FROM coefficient_store s
WHERE (SELECT hwm FROM m) IS NOT NULL
  AND (s.timestamp IS NULL OR s.timestamp NOT IN (SELECT timestamp FROM kept))
UNION ALL
SELECT * FROM kept WHERE (SELECT hwm FROM m) IS NOT NULL
UNION ALL
SELECT * FROM batch WHERE (SELECT hwm FROM m) IS NULL
