WITH s AS (
  SELECT timestamp, sous_profil, cp FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, sous_profil ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, upper(CLEAN_TEXT(sous_profil)) AS sous_profil,
                 coefficient_ajuste AS cp
          FROM coefficient_records) parsed) ranked
  WHERE rn = 1
),
stats AS (
  SELECT sous_profil, count(*) AS n_rows, count(*) FILTER (WHERE cp IS NULL) AS n_null_cp, min(cp) AS cp_min,
         max(cp) AS cp_max, avg(cp) AS cp_mean, stddev_samp(cp) AS cp_stddev, min(timestamp) AS first_ts,
         max(timestamp) AS last_ts
  FROM s GROUP BY sous_profil
)
SELECT * FROM stats
