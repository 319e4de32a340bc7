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
-- Zones jammed at the same time: jams are runs of congested readings at most ten minutes apart.
, i AS (SELECT DISTINCT zone, ts FROM r WHERE zone IS NOT NULL AND ts IS NOT NULL AND occupancy_rate > 80),
  l AS (SELECT zone, ts, lag(ts) OVER (PARTITION BY zone ORDER BY ts) AS prev FROM i),
  g AS (SELECT zone, ts, sum(CASE WHEN ts - prev <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
          OVER (PARTITION BY zone ORDER BY ts ROWS UNBOUNDED PRECEDING) AS jam FROM l),
  j AS (SELECT zone, min(ts) AS a, max(ts) AS b FROM g GROUP BY zone, jam)
SELECT x.zone AS zone_a, y.zone AS zone_b, count(*) AS n_overlaps,
  sum(epoch_us(least(x.b, y.b)) - epoch_us(greatest(x.a, y.a))) / 60e6 AS shared_minutes
FROM j x JOIN j y ON x.zone < y.zone AND greatest(x.a, y.a) < least(x.b, y.b)
GROUP BY ALL
