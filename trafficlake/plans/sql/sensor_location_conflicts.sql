-- Sensors reporting from more than one road or zone.
SELECT sensor_id, count(*) AS n_readings, count(DISTINCT road_id) AS n_roads, count(DISTINCT zone) AS n_zones
FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
HAVING count(DISTINCT road_id) > 1 OR count(DISTINCT zone) > 1
