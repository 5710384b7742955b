WITH
-- @calendar
t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1
),
c AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
features AS (
SELECT t.timestamp, t.trl, t.tnl, c.sous_profil, c.cp,
       CAST(dayofweek(t.timestamp) AS INTEGER) AS day_of_week,
       CAST(dayofyear(t.timestamp) AS INTEGER) AS day_of_year,
       hour(t.timestamp) * 2 + minute(t.timestamp) / 30.0 AS half_hour,
       coalesce(h.fr_holiday, '000') AS fr_holiday,
       coalesce(h.is_public_holiday, false) AS is_public_holiday
FROM t
LEFT JOIN (SELECT * FROM c WHERE timestamp IS NOT NULL) c ON t.timestamp = c.timestamp
LEFT JOIN by_day h ON CAST(t.timestamp AS DATE) = h.date
WHERE t.timestamp IS NOT NULL
)
SELECT * FROM features
