WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
v AS (SELECT *, CAST(timestamp AS DATE) AS day FROM s WHERE timestamp IS NOT NULL AND sous_profil IS NOT NULL AND cp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sous_profil, day ORDER BY cp DESC, timestamp) AS rn,
             avg(cp) OVER (PARTITION BY sous_profil, day) AS day_cp_mean FROM v)
SELECT sous_profil, day, timestamp AS peak_ts, cp AS peak_cp, day_cp_mean FROM r WHERE rn = 1
