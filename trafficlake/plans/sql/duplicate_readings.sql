-- Readings delivered more than once.
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, count(*) AS n_copies FROM readings GROUP BY ALL HAVING count(*) >= 2
