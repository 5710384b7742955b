WITH
-- @calendar
done AS (SELECT 1)
SELECT * FROM calendar
