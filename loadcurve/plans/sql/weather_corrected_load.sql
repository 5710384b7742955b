WITH c AS (
  SELECT PARSE_INSTANT(horodate) AS ts, upper(CLEAN_TEXT(sous_profil)) AS sp, arg_min({'v': coefficient_ajuste}, record_id).v AS cp
  FROM coefficient_records GROUP BY 1, 2
), t AS (
  SELECT PARSE_INSTANT(horodate) AS ts, arg_min({'a': temperature_realisee_lissee_degc, 'b': temperature_normale_lissee_degc}, record_id) AS v
  FROM temperature_records GROUP BY 1
), r AS (
  SELECT c.ts, sp, cp, v.a AS trl, v.b AS tnl FROM c JOIN t ON c.ts = t.ts
  WHERE sp IS NOT NULL AND cp <> 9999.0 AND v.a <> -99.9 AND v.b <> -99.9
), s AS (
  SELECT sp, CASE WHEN max(trl) > min(trl) THEN regr_slope(cp, trl) ELSE 0 END AS slope FROM r GROUP BY sp
)
SELECT r.ts AS timestamp, r.sp AS sous_profil, cp, trl, tnl, cp + slope * (tnl - trl) AS cp_corrected
FROM r JOIN s ON r.sp = s.sp
