WITH
-- @calendar
slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-12-31 23:30:00', INTERVAL 30 MINUTE)) AS slot
)
SELECT s.slot,
       CAST(dayofweek(s.slot) AS INTEGER) AS day_of_week,
       CAST(dayofyear(s.slot) AS INTEGER) AS day_of_year,
       hour(s.slot) * 2 + minute(s.slot) / 30.0 AS half_hour,
       coalesce(b.fr_holiday, '000') AS fr_holiday,
       coalesce(b.is_public_holiday, false) AS is_public_holiday
FROM slots s LEFT JOIN by_day b ON CAST(s.slot AS DATE) = b.date
