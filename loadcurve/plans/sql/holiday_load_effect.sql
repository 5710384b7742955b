WITH
-- @calendar
s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
)
SELECT s.sous_profil, coalesce(b.fr_holiday, '000') AS fr_holiday, coalesce(b.is_public_holiday, false) AS is_public_holiday,
       avg(s.cp) AS cp_mean, count(*) AS n
FROM s LEFT JOIN by_day b ON CAST(s.timestamp AS DATE) = b.date
WHERE s.timestamp IS NOT NULL AND s.sous_profil IS NOT NULL AND s.cp IS NOT NULL
GROUP BY 1, 2, 3
