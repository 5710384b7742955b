SELECT record_id, PARSE_INSTANT(horodate) AS timestamp, sous_profil, coefficient_ajuste AS cp
FROM coefficient_records
