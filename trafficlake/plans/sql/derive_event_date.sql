-- Readings with the date text of their time.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, split_part(event_time, 'T', 1) AS event_date FROM readings
