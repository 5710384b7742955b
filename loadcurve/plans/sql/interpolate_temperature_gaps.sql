WITH t AS (
  SELECT timestamp, trl, tnl FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY record_id) AS rn
    FROM (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp,
                 temperature_realisee_lissee_degc AS trl, temperature_normale_lissee_degc AS tnl
          FROM temperature_records) parsed) ranked
  WHERE rn = 1 AND timestamp IS NOT NULL
),
k AS (SELECT timestamp, trl FROM t WHERE epoch_us(timestamp) % 1800000000 = 0 AND trl IS NOT NULL),
grid AS (SELECT unnest(generate_series((SELECT min(timestamp) FROM k), (SELECT max(timestamp) FROM k), INTERVAL 30 MINUTE)) AS slot),
j AS (
  SELECT g.slot, k.trl,
         max(CASE WHEN k.trl IS NOT NULL THEN g.slot END) OVER (ORDER BY g.slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
         min(CASE WHEN k.trl IS NOT NULL THEN g.slot END) OVER (ORDER BY g.slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
  FROM grid g LEFT JOIN k ON g.slot = k.timestamp
)
SELECT j.slot,
       CASE WHEN j.trl IS NOT NULL THEN j.trl
            ELSE k0.trl + (k1.trl - k0.trl) * (epoch_us(j.slot) - epoch_us(j.t0)) / (epoch_us(j.t1) - epoch_us(j.t0)) END AS trl,
       j.trl IS NULL AS filled
FROM j JOIN k k0 ON k0.timestamp = j.t0 JOIN k k1 ON k1.timestamp = j.t1
