-- Readings more than three standard deviations from their road's mean speed.
WITH s AS (SELECT road_id, avg(average_speed) AS road_mean, stddev_pop(average_speed) AS road_sd FROM readings
           WHERE road_id IS NOT NULL AND average_speed IS NOT NULL GROUP BY road_id)
SELECT x.sensor_id, x.road_id, x.road_type, x.zone, x.vehicle_count, x.average_speed, x.occupancy_rate, x.event_time, s.road_mean, s.road_sd, (x.average_speed - s.road_mean) / s.road_sd AS z_score
FROM readings x JOIN s ON x.road_id = s.road_id
WHERE x.average_speed IS NOT NULL AND s.road_sd > 0 AND abs(x.average_speed - s.road_mean) > 3 * s.road_sd
