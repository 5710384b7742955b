WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
)
SELECT sous_profil, CAST(timestamp AS DATE) AS day, sum(cp) AS cp_sum, count(*) AS n_slots,
       count(*) FILTER (WHERE cp IS NULL) AS n_null
FROM s WHERE timestamp IS NOT NULL AND sous_profil IS NOT NULL
GROUP BY 1, 2
