WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
v AS (SELECT * FROM s WHERE sous_profil IS NOT NULL AND cp IS NOT NULL),
m AS (SELECT sous_profil, median(cp) AS profile_median FROM v GROUP BY sous_profil)
SELECT v.timestamp, v.sous_profil, v.cp, m.profile_median
FROM v JOIN m USING (sous_profil)
WHERE v.cp > 10 * m.profile_median OR v.cp < 0
