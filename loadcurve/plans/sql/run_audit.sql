WITH recs AS (
  SELECT 'temperature' AS dataset, run_id, PARSE_INSTANT(horodate) AS ts FROM temperature_records
  UNION ALL
  SELECT 'coefficient', run_id, PARSE_INSTANT(horodate) FROM coefficient_records
)
SELECT r.run_id, r.dataset, r.status,
       count(x.run_id) AS n_records,
       count(x.run_id) FILTER (WHERE x.ts IS NULL) AS n_bad_time,
       count(DISTINCT x.ts) + CASE WHEN count(x.run_id) FILTER (WHERE x.ts IS NULL) > 0 THEN 1 ELSE 0 END AS n_kept,
       count(x.run_id) FILTER (WHERE x.ts < r.started_at - INTERVAL 14 DAY) AS n_late
FROM fetch_runs r LEFT JOIN recs x ON x.run_id = r.run_id AND x.dataset = r.dataset
WHERE r.source = 'export'
GROUP BY r.run_id, r.dataset, r.status
