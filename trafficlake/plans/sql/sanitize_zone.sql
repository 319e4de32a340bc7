-- Readings with a folder-safe zone key.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, replace(zone, ' ', '_') AS zone_key FROM readings
