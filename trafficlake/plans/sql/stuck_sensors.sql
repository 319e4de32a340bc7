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
-- Runs of at least ten consecutive distinct readings of a sensor with identical measures.
, t AS (SELECT DISTINCT sensor_id, ts, vehicle_count, average_speed, occupancy_rate FROM r
        WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicle_count IS NOT NULL
          AND average_speed IS NOT NULL AND occupancy_rate IS NOT NULL),
  l AS (SELECT *, lag(vehicle_count) OVER w AS pv, lag(average_speed) OVER w AS ps, lag(occupancy_rate) OVER w AS po FROM t
        WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, vehicle_count, average_speed, occupancy_rate)),
  g AS (SELECT *, sum(CASE WHEN pv = vehicle_count AND ps = average_speed AND po = occupancy_rate THEN 0 ELSE 1 END)
          OVER (PARTITION BY sensor_id ORDER BY ts, vehicle_count, average_speed, occupancy_rate ROWS UNBOUNDED PRECEDING) AS grp
        FROM l)
SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings,
  any_value(vehicle_count) AS vehicle_count, any_value(average_speed) AS average_speed, any_value(occupancy_rate) AS occupancy_rate
FROM g GROUP BY sensor_id, grp HAVING count(*) >= 10
