-- Readings per zone and ten-point occupancy bucket.
SELECT zone,
  CAST(CASE WHEN occupancy_rate < 0 OR occupancy_rate > 100 THEN -1 WHEN occupancy_rate = 100 THEN 90
       ELSE (occupancy_rate // 10) * 10 END AS INTEGER) AS bucket_start,
  count(*) AS n_readings
FROM readings WHERE occupancy_rate IS NOT NULL GROUP BY 1, 2
