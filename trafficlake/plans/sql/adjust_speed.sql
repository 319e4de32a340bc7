-- Readings with the road-type speed offset applied, floored at zero.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time,
  CASE WHEN average_speed IS NULL THEN NULL
       ELSE greatest(0.0, average_speed + CASE road_type WHEN 'autoroute' THEN 20.0 WHEN 'rue' THEN -10.0 ELSE 0.0 END) END AS adjusted_speed
FROM readings
