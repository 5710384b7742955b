WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
v AS (SELECT * FROM s WHERE timestamp IS NOT NULL AND sous_profil IS NOT NULL)
SELECT a.timestamp, a.sous_profil, a.cp, b.cp AS cp_lag_1d, c.cp AS cp_lag_7d
FROM v a
LEFT JOIN v b ON b.sous_profil = a.sous_profil AND b.timestamp = a.timestamp - INTERVAL 24 HOUR
LEFT JOIN v c ON c.sous_profil = a.sous_profil AND c.timestamp = a.timestamp - INTERVAL 168 HOUR
