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
-- The five roads with the most vehicles each day.
, d AS (SELECT CAST(ts AS DATE) AS day, road_id, CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles FROM r
        WHERE ts IS NOT NULL AND road_id IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY 1, 2),
  k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_vehicles DESC, road_id ASC) AS pos FROM d)
SELECT day, CAST(pos AS INTEGER) AS road_rank, road_id, total_vehicles FROM k WHERE pos <= 5
