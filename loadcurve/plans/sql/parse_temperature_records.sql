SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
       temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
FROM temperature_records
