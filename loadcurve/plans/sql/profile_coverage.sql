WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
)
SELECT sous_profil, month, count(DISTINCT timestamp) AS present,
       CAST(48 * day(last_day(month)) AS BIGINT) AS expected,
       count(DISTINCT timestamp) / (48.0 * day(last_day(month))) AS coverage
FROM (SELECT *, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM s) m
WHERE sous_profil IS NOT NULL AND timestamp IS NOT NULL AND epoch_us(timestamp) % 1800000000 = 0
GROUP BY sous_profil, month
