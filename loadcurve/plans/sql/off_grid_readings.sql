WITH p AS (SELECT record_id, PARSE_INSTANT(horodate) AS timestamp FROM temperature_records)
SELECT record_id, timestamp,
       make_timestamp(CAST(floor((epoch_us(timestamp) + 900000000) / 1800000000) AS BIGINT) * 1800000000) AS nearest_slot
FROM p
WHERE timestamp IS NOT NULL AND epoch_us(timestamp) % 1800000000 <> 0
