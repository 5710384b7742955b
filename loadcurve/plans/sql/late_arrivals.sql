WITH RECURSIVE
runs AS (
  SELECT run_id, coalesce(full_refresh, false) AS full_refresh, row_number() OVER (ORDER BY run_id) AS k
  FROM fetch_runs WHERE dataset = 'temperature' AND source = 'export'
),
batch AS (
  SELECT * EXCLUDE (rn, record_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, timestamp ORDER BY record_id) AS rn
    FROM (SELECT run_id, record_id, PARSE_INSTANT(horodate) AS timestamp, temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records WHERE run_id IN (SELECT run_id FROM runs)) p) r
  WHERE rn = 1
),
r AS (SELECT runs.*, (SELECT max(timestamp) FROM batch b WHERE b.run_id = runs.run_id) AS m FROM runs),
walk(k, run_id, mark_before, mark_after, replaces) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), false
  UNION ALL
  SELECT r.k, r.run_id, w.mark_after,
         CASE WHEN r.full_refresh OR w.mark_after IS NULL THEN r.m
              WHEN r.m IS NULL THEN w.mark_after
              ELSE greatest(w.mark_after, r.m) END,
         r.full_refresh OR w.mark_after IS NULL
  FROM walk w JOIN r ON r.k = w.k + 1
),
marks AS (SELECT * FROM walk WHERE k > 0),
last AS (SELECT max(run_id) AS run_id FROM marks WHERE replaces)
SELECT b.run_id, b.timestamp, b.trl, b.tnl, m.mark_before AS mark
FROM batch b JOIN marks m ON b.run_id = m.run_id
WHERE NOT m.replaces AND b.timestamp IS NOT NULL AND b.timestamp <= m.mark_before
