WITH
-- @calendar
done AS (SELECT 1)
SELECT date, vacances_zone_a, vacances_zone_b, vacances_zone_c, is_public_holiday, fr_holiday, names FROM by_day
