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
)
SELECT page_id, run_id, page_no, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.results') ELSE 0 END AS INTEGER) AS n_records,
       CAST(CASE WHEN status = 'ok' THEN len(list_filter(
              from_json(json_extract(body, '$.results'), '[{"horodate": "VARCHAR"}]'),
              lambda x: PARSE_INSTANT(x.horodate) IS NULL)) ELSE 0 END AS INTEGER) AS n_bad_time
FROM pages
