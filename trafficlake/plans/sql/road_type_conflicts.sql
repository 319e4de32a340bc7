-- Roads reported under more than one road type.
WITH t AS (SELECT road_id, road_type, count(*) AS n FROM readings
           WHERE road_id IS NOT NULL AND road_type IS NOT NULL GROUP BY 1, 2),
  k AS (SELECT *, row_number() OVER (PARTITION BY road_id ORDER BY n DESC, road_type ASC) AS pos,
          sum(n) OVER (PARTITION BY road_id) AS total, count(*) OVER (PARTITION BY road_id) AS n_types FROM t)
SELECT road_id, CAST(total AS BIGINT) AS n_readings, n_types, road_type AS main_type, CAST(total - n AS BIGINT) AS n_off_type
FROM k WHERE pos = 1 AND n_types >= 2
