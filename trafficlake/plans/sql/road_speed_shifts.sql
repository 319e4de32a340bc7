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
-- The cut into two parts of at least seven days that leaves the smallest squared differences.
, d AS (SELECT road_id, CAST(ts AS DATE) AS day, avg(average_speed) AS v FROM r
        WHERE ts IS NOT NULL AND road_id IS NOT NULL AND average_speed BETWEEN 0 AND 300 GROUP BY ALL),
  c AS (SELECT a.road_id, a.day,
          avg(b.v) FILTER (b.day < a.day) AS m1, avg(b.v) FILTER (b.day >= a.day) AS m2,
          coalesce(var_pop(b.v) FILTER (b.day < a.day) * count(*) FILTER (b.day < a.day), 0)
            + var_pop(b.v) FILTER (b.day >= a.day) * count(*) FILTER (b.day >= a.day) AS s,
          var_pop(b.v) * count(*) AS whole
        FROM d a JOIN d b USING (road_id) GROUP BY ALL
        HAVING count(*) FILTER (b.day < a.day) >= 7 AND count(*) FILTER (b.day >= a.day) >= 7),
  t AS (SELECT *, min(s) OVER (PARTITION BY road_id) AS least FROM c)
SELECT road_id, day AS shift_day, m1 AS speed_before, m2 AS speed_after,
  CASE WHEN whole < 1e-6 THEN 0.0 ELSE 1 - s / whole END AS explained
FROM t WHERE s <= least + 1e-6 QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY day) = 1
