WITH delivered AS (
  SELECT 'temperatures' AS tab, PARSE_INSTANT(horodate) AS ts, NULL AS sp,
         arg_max({'a': temperature_realisee_lissee_degc, 'b': temperature_normale_lissee_degc}, record_id) AS v
  FROM temperature_records GROUP BY ALL
  UNION ALL
  SELECT 'coefficients', PARSE_INSTANT(horodate), upper(CLEAN_TEXT(sous_profil)) AS sp,
         arg_max({'a': coefficient_ajuste, 'b': NULL::DOUBLE}, record_id)
  FROM coefficient_records GROUP BY ALL
), stored AS (
  SELECT 'temperatures' AS tab, timestamp AS ts, NULL AS sp, trl AS a, tnl AS b FROM temperature_store
  UNION ALL
  SELECT 'coefficients', timestamp, upper(CLEAN_TEXT(sous_profil)), cp, NULL FROM coefficient_store
), pairs AS (
  SELECT coalesce(d.tab, s.tab) AS tab, coalesce(d.ts, s.ts) AS ts, coalesce(d.sp, s.sp) AS sp,
         bool_or(d.tab IS NOT NULL) AS in_delivered, count(s.tab) AS n_stored,
         bool_or(s.tab IS NOT NULL AND d.tab IS NOT NULL AND d.v.a IS NOT DISTINCT FROM s.a AND d.v.b IS NOT DISTINCT FROM s.b) AS same
  FROM (FROM delivered WHERE ts IS NOT NULL) d
  FULL JOIN (FROM stored WHERE ts IS NOT NULL) s
    ON d.tab = s.tab AND d.ts = s.ts AND coalesce('x' || d.sp, '') = coalesce('x' || s.sp, '')
  GROUP BY ALL
)
SELECT tab AS table_name, CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*) FILTER (n_stored = 0) AS n_missing,
       count(*) FILTER (NOT in_delivered) AS n_extra,
       count(*) FILTER (same) AS n_same,
       count(*) FILTER (in_delivered AND n_stored > 0 AND NOT same) AS n_changed,
       count(*) FILTER (n_stored > 1) AS n_repeated
FROM pairs GROUP BY 1, 2
