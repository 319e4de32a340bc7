-- Readings above the congestion threshold.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time FROM readings WHERE occupancy_rate > 80
