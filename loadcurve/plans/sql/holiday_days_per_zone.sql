WITH
-- @calendar
zones AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) z(zone)),
years AS (SELECT * FROM (VALUES (2023), (2024)) y(year)),
counts AS (
  SELECT CAST(year(date) AS INTEGER) AS year, zone,
         count(*) FILTER (WHERE CASE zone WHEN 'A' THEN vacances_zone_a WHEN 'B' THEN vacances_zone_b ELSE vacances_zone_c END) AS school_days,
         count(*) FILTER (WHERE is_public_holiday) AS public_days,
         count(*) FILTER (WHERE is_public_holiday AND CASE zone WHEN 'A' THEN vacances_zone_a WHEN 'B' THEN vacances_zone_b ELSE vacances_zone_c END) AS both_days
  FROM by_day CROSS JOIN zones
  GROUP BY 1, 2
)
SELECT y.year, z.zone, coalesce(c.school_days, 0) AS school_days, coalesce(c.public_days, 0) AS public_days,
       coalesce(c.both_days, 0) AS both_days
FROM years y CROSS JOIN zones z LEFT JOIN counts c ON c.year = y.year AND c.zone = z.zone
