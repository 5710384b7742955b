SELECT timestamp, sous_profil, cp,
       CAST(dayofweek(timestamp) AS INTEGER) AS day_of_week,
       CAST(dayofyear(timestamp) AS INTEGER) AS day_of_year,
       hour(timestamp) * 2 + minute(timestamp) / 30.0 AS half_hour
FROM coefficient_store
