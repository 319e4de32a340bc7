-- Partial aggregate per zone, road and road type.
SELECT zone, road_id, road_type, count(*) AS n_readings,
  CAST(sum(vehicle_count) AS BIGINT) AS vc_sum, count(vehicle_count) AS vc_count, max(vehicle_count) AS vc_max,
  sum(average_speed) AS speed_sum, count(average_speed) AS speed_count,
  CAST(count(*) FILTER (WHERE occupancy_rate > 80) AS BIGINT) AS congested
FROM readings GROUP BY zone, road_id, road_type
