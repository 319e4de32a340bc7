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
-- All cuts of the day into five runs of hours, the second and fourth busier than their neighbours.
, h AS (SELECT zone, hour(ts) AS h, avg(occupancy_rate) AS v FROM r
        WHERE ts IS NOT NULL AND zone IS NOT NULL AND occupancy_rate BETWEEN 0 AND 100 GROUP BY ALL),
  z AS (SELECT zone FROM h GROUP BY zone HAVING count(*) = 24),
  -- Every stretch of hours with its mean and its squared differences from it.
  p AS (SELECT a.zone, a.h AS a, b.h AS b, avg(c.v) AS m, var_pop(c.v) * count(*) AS s
        FROM h a JOIN z USING (zone) JOIN h b ON a.zone = b.zone AND a.h <= b.h
        JOIN h c ON a.zone = c.zone AND c.h BETWEEN a.h AND b.h GROUP BY ALL),
  q AS (SELECT p2.zone, p2.a AS morning_start, p2.b AS morning_end, p4.a AS evening_start, p4.b AS evening_end,
          p1.s + p2.s + p3.s + p4.s + p5.s AS s
        FROM p p1 JOIN p p2 ON p1.zone = p2.zone AND p1.a = 0 AND p2.a = p1.b + 1 AND p2.m > p1.m
        JOIN p p3 ON p3.zone = p1.zone AND p3.a = p2.b + 1 AND p2.m > p3.m
        JOIN p p4 ON p4.zone = p1.zone AND p4.a = p3.b + 1 AND p4.m > p3.m
        JOIN p p5 ON p5.zone = p1.zone AND p5.a = p4.b + 1 AND p5.b = 23 AND p4.m > p5.m)
SELECT zone, CAST(morning_start AS INT) AS morning_start, CAST(morning_end AS INT) AS morning_end,
  CAST(evening_start AS INT) AS evening_start, CAST(evening_end AS INT) AS evening_end
FROM (SELECT *, min(s) OVER (PARTITION BY zone) AS least FROM q) WHERE s <= least + 1e-6
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY morning_start, morning_end, evening_start, evening_end) = 1
