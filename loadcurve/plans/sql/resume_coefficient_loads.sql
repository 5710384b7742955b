WITH RECURSIVE
runs AS (
  SELECT run_id, coalesce(full_refresh, false) AS full_refresh, row_number() OVER (ORDER BY run_id) AS k
  FROM fetch_runs WHERE dataset = 'coefficient' AND source = 'export' AND coalesce(status, '') <> 'completed'
),
batch AS (
  SELECT * EXCLUDE (rn, record_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, timestamp ORDER BY record_id) AS rn
    FROM (SELECT run_id, record_id, PARSE_INSTANT(horodate) AS timestamp, sous_profil, coefficient_ajuste AS cp
          FROM coefficient_records WHERE run_id IN (SELECT run_id FROM runs)) p) r
  WHERE rn = 1
),
r AS (SELECT runs.*, (SELECT max(timestamp) FROM batch b WHERE b.run_id = runs.run_id) AS m FROM runs),
walk(k, run_id, mark_before, mark_after, replaces) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), (SELECT max(timestamp) FROM coefficient_store), false
  UNION ALL
  SELECT r.k, r.run_id, w.mark_after,
         CASE WHEN r.full_refresh OR w.mark_after IS NULL THEN r.m
              WHEN r.m IS NULL THEN w.mark_after
              ELSE greatest(w.mark_after, r.m) END,
         r.full_refresh OR w.mark_after IS NULL
  FROM walk w JOIN r ON r.k = w.k + 1
),
marks AS (SELECT * FROM walk WHERE k > 0),
last AS (SELECT max(run_id) AS run_id FROM marks WHERE replaces), accepted AS (
  SELECT b.* FROM batch b JOIN marks m ON b.run_id = m.run_id
  WHERE ((SELECT run_id FROM last) IS NULL OR b.run_id >= (SELECT run_id FROM last)) AND b.timestamp IS NOT NULL
    AND (b.run_id = (SELECT run_id FROM last) OR b.timestamp >= CAST(CAST(m.mark_before AS DATE) - INTERVAL 7 DAY AS TIMESTAMP))
),
winners AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY run_id DESC) AS rn FROM accepted) x
  WHERE rn = 1
)
SELECT * FROM winners
UNION ALL
SELECT timestamp, sous_profil, cp FROM batch WHERE run_id = (SELECT run_id FROM last) AND timestamp IS NULL
UNION ALL
SELECT timestamp, sous_profil, cp FROM coefficient_store
WHERE (SELECT run_id FROM last) IS NULL AND (timestamp IS NULL OR timestamp NOT IN (SELECT timestamp FROM winners))
