SELECT timestamp, sous_profil, cp
FROM (
  SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
  FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, sous_profil, coefficient_ajuste AS cp
        FROM coefficient_records) parsed
) ranked
WHERE rn = 1
