-- The three published KPI tables over all readings, tagged by table.
SELECT 'zone_stats' AS kpi, zone, CAST(NULL AS VARCHAR) AS road_id, CAST(NULL AS VARCHAR) AS road_type,
  avg(vehicle_count) AS avg_traffic, max(vehicle_count) AS max_traffic,
  CAST(NULL AS DOUBLE) AS avg_speed, CAST(NULL AS BIGINT) AS congestion_incidents
FROM readings GROUP BY zone
UNION ALL
SELECT 'road_stats', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL FROM readings GROUP BY road_id, road_type
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*) FROM readings WHERE occupancy_rate > 80 GROUP BY zone
