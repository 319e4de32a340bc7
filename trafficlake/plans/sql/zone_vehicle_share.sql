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
-- Each zone's share of the day's vehicles.
, d AS (SELECT CAST(ts AS DATE) AS day, zone, CAST(sum(vehicle_count) AS BIGINT) AS zone_vehicles FROM r
        WHERE ts IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY 1, 2)
SELECT day, zone, zone_vehicles, CAST(sum(zone_vehicles) OVER (PARTITION BY day) AS BIGINT) AS day_vehicles,
  CASE WHEN sum(zone_vehicles) OVER (PARTITION BY day) = 0 THEN NULL
       ELSE zone_vehicles / sum(zone_vehicles) OVER (PARTITION BY day) END AS vehicle_share
FROM d
