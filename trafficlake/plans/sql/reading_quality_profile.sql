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
-- Missing and invalid values per column.
SELECT * FROM (
  SELECT 'sensor_id' AS column_name, count(*) AS n_rows, CAST(count(*) FILTER (WHERE sensor_id IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE sensor_id = '' OR regexp_matches(sensor_id, '^\s|\s$')) AS BIGINT) AS n_invalid FROM r
  UNION ALL SELECT 'road_id', count(*), CAST(count(*) FILTER (WHERE road_id IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE road_id = '' OR regexp_matches(road_id, '^\s|\s$')) AS BIGINT) FROM r
  UNION ALL SELECT 'road_type', count(*), CAST(count(*) FILTER (WHERE road_type IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE road_type = '' OR regexp_matches(road_type, '^\s|\s$')) AS BIGINT) FROM r
  UNION ALL SELECT 'zone', count(*), CAST(count(*) FILTER (WHERE zone IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE zone = '' OR regexp_matches(zone, '^\s|\s$')) AS BIGINT) FROM r
  UNION ALL SELECT 'vehicle_count', count(*), CAST(count(*) FILTER (WHERE vehicle_count IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE vehicle_count < 0) AS BIGINT) FROM r
  UNION ALL SELECT 'average_speed', count(*), CAST(count(*) FILTER (WHERE average_speed IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE average_speed < 0 OR average_speed > 300) AS BIGINT) FROM r
  UNION ALL SELECT 'occupancy_rate', count(*), CAST(count(*) FILTER (WHERE occupancy_rate IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE occupancy_rate < 0 OR occupancy_rate > 100) AS BIGINT) FROM r
  UNION ALL SELECT 'event_time', count(*), CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND ts IS NULL) AS BIGINT) FROM r
)
