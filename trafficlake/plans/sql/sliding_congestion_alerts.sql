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
-- Fifteen-minute windows sliding by five where most measured readings are congested.
, w AS (SELECT zone, occupancy_rate, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(CAST(k * 5 AS BIGINT)) AS window_start
        FROM r, range(3) t(k)
        WHERE ts IS NOT NULL AND zone IS NOT NULL AND occupancy_rate IS NOT NULL)
SELECT window_start, zone, count(*) AS n_measured, count(*) FILTER (WHERE occupancy_rate > 80) AS congested
FROM w GROUP BY 1, 2
HAVING count(*) >= 10 AND count(*) FILTER (WHERE occupancy_rate > 80) / count(*) > 0.5
