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
-- Congestion episodes per sensor: runs of congested instants at most ten minutes apart.
, i AS (SELECT sensor_id, ts, max(occupancy_rate) AS max_occ, bool_or(occupancy_rate > 80) AS hot FROM r
        WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY 1, 2),
  l AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(hot) OVER w AS prev_hot FROM i
        WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
  h AS (SELECT *, sum(CASE WHEN coalesce(prev_hot, false) AND ts - prev_ts <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
          OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp FROM l WHERE hot)
SELECT sensor_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_instants, max(max_occ) AS max_occupancy
FROM h GROUP BY sensor_id, grp
