SELECT 'temperatures' AS table_name, max(timestamp) AS high_water_mark, count(*) AS n_rows FROM temperature_store
UNION ALL
SELECT 'coefficients', max(timestamp), count(*) FROM coefficient_store
