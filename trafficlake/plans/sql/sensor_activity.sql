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
-- Activity summary per sensor.
SELECT sensor_id, count(*) AS n_readings, min(ts) AS first_seen, max(ts) AS last_seen,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS n_bad_time,
  CAST(count(*) FILTER (WHERE vehicle_count IS NULL AND average_speed IS NULL AND occupancy_rate IS NULL) AS BIGINT) AS n_no_measure
FROM r WHERE sensor_id IS NOT NULL GROUP BY sensor_id
