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
-- Invalid readings with their reasons.
, j AS (SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, list_filter([
    CASE WHEN sensor_id IS NULL THEN 'missing_sensor' END,
    CASE WHEN zone IS NULL THEN 'missing_zone' END,
    CASE WHEN ts IS NULL THEN 'bad_time' END,
    CASE WHEN vehicle_count < 0 THEN 'vehicle_count_out_of_range' END,
    CASE WHEN occupancy_rate < 0 OR occupancy_rate > 100 THEN 'occupancy_out_of_range' END,
    CASE WHEN average_speed < 0 OR average_speed > 300 THEN 'speed_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT * FROM j WHERE len(reasons) > 0
