WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
v AS (SELECT *, CAST(timestamp AS DATE) AS day FROM s WHERE timestamp IS NOT NULL AND sous_profil IS NOT NULL AND cp IS NOT NULL),
totals AS (SELECT sous_profil, day, sum(cp) AS day_total, count(*) AS n_slots FROM v GROUP BY sous_profil, day)
SELECT v.sous_profil, v.day, v.timestamp, hour(v.timestamp) * 2 + minute(v.timestamp) / 30.0 AS half_hour, v.cp,
       t.day_total, t.n_slots, CASE WHEN t.day_total <> 0 THEN v.cp / t.day_total END AS share
FROM v JOIN totals t USING (sous_profil, day)
