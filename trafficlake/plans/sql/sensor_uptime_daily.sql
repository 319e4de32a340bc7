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
-- Readings and active five-minute intervals per sensor and day.
SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n_readings,
  count(DISTINCT hour(ts) * 12 + minute(ts) // 5) AS active_intervals,
  count(DISTINCT hour(ts) * 12 + minute(ts) // 5) / 288.0 AS uptime
FROM r WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
