WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
      THEN TRY_CAST(substr(event_time, 1, 10) || ' ' || CASE
             WHEN length(event_time) = 10 THEN '00:00:00'
             WHEN length(regexp_extract(event_time, '^.{11}([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)', 1)) = 5
               THEN regexp_extract(event_time, '^.{11}([0-9]{2}:[0-9]{2})', 1) || ':00'
             ELSE regexp_extract(event_time, '^.{11}([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)', 1) END
           AS TIMESTAMP)
    END AS ts
  FROM readings
)
-- Sensors silent for more than six hours before the newest reading.
, s AS (SELECT sensor_id, max(ts) AS last_seen FROM r WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
  n AS (SELECT max(last_seen) AS now FROM s)
SELECT sensor_id, last_seen, epoch_us(now - last_seen) / 3600000000.0 AS silent_hours
FROM s, n WHERE epoch_us(now - last_seen) > 6 * 3600000000
