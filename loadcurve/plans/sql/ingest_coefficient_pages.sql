WITH pages AS (
  SELECT p.*,
    CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
      WHEN body IS NULL THEN 'missing_body'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(body, '$.results') IS NULL OR json_type(body, '$.results') = 'NULL' THEN 'no_results'
      WHEN json_array_length(body, '$.results') = 0 THEN 'empty'
      ELSE 'ok'
    END AS status
  FROM feed_pages p
),
recs AS (
  SELECT p.page_id,
         from_json(json_extract(p.body, '$.results'),
                   '[{"horodate": "VARCHAR", "sous_profil": "VARCHAR", "coefficient_ajuste": "DOUBLE"}]') AS l
  FROM pages p JOIN fetch_runs r ON p.run_id = r.run_id
  WHERE r.dataset = 'coefficient' AND p.status IN ('ok', 'empty', 'no_results')
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, PARSE_INSTANT(l[i].horodate) AS timestamp,
       l[i].sous_profil AS sous_profil, l[i].coefficient_ajuste AS cp
FROM recs, LATERAL (SELECT unnest(generate_series(1, len(recs.l))) AS i) idx
WHERE recs.l IS NOT NULL
