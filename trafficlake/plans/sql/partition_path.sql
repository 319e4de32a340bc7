-- Readings with their legacy raw-zone folder.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, '/lake/raw/' || split_part(event_time, 'T', 1) || '/' || replace(zone, ' ', '_') AS partition_path FROM readings
