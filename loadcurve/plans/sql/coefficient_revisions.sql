WITH p AS (
  SELECT DISTINCT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
         coefficient_ajuste AS cp
  FROM coefficient_records
)
SELECT timestamp, sous_profil, count(*) AS n_deliveries,
       count(DISTINCT cp) + max(CASE WHEN cp IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_min_null(cp, record_id) AS first_cp, arg_max_null(cp, record_id) AS last_cp
FROM p WHERE timestamp IS NOT NULL AND sous_profil IS NOT NULL
GROUP BY timestamp, sous_profil
HAVING count(*) >= 2
