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
-- Daily mean speed per road and change from the previous day.
, d AS (SELECT road_id, CAST(ts AS DATE) AS day, avg(average_speed) AS avg_speed FROM r
        WHERE road_id IS NOT NULL AND ts IS NOT NULL AND average_speed IS NOT NULL GROUP BY 1, 2)
SELECT a.road_id, a.day, a.avg_speed, b.avg_speed AS prev_avg_speed, a.avg_speed - b.avg_speed AS speed_change
FROM d a LEFT JOIN d b ON a.road_id = b.road_id AND b.day = a.day - INTERVAL 1 DAY
