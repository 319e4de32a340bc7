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
-- Mean speed in and out of rush hour per road type.
SELECT road_type,
  avg(CASE WHEN hour(ts) IN (8, 9, 10, 17, 18, 19) THEN average_speed END) AS rush_speed,
  avg(CASE WHEN hour(ts) NOT IN (8, 9, 10, 17, 18, 19) THEN average_speed END) AS other_speed,
  avg(CASE WHEN hour(ts) NOT IN (8, 9, 10, 17, 18, 19) THEN average_speed END)
    - avg(CASE WHEN hour(ts) IN (8, 9, 10, 17, 18, 19) THEN average_speed END) AS speed_gap
FROM r WHERE ts IS NOT NULL AND average_speed IS NOT NULL GROUP BY road_type
