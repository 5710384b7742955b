WITH last AS (
  SELECT dataset, max(run_id) AS last_run_id FROM fetch_runs
  WHERE source = 'export' AND status = 'completed' GROUP BY dataset
),
recs AS (
  SELECT 'temperature' AS dataset, run_id, PARSE_INSTANT(horodate) AS ts FROM temperature_records
  UNION ALL
  SELECT 'coefficient', run_id, PARSE_INSTANT(horodate) FROM coefficient_records
)
SELECT l.dataset, l.last_run_id, r.started_at, max(x.ts) AS newest_reading,
       (epoch_us(r.started_at) - epoch_us(max(x.ts))) / 3600000000.0 AS lag_hours
FROM last l JOIN fetch_runs r ON r.run_id = l.last_run_id
LEFT JOIN recs x ON x.run_id = l.last_run_id AND x.dataset = l.dataset
GROUP BY l.dataset, l.last_run_id, r.started_at
