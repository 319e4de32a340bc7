-- Congested readings per zone.
SELECT zone, count(*) AS congestion_incidents FROM readings WHERE occupancy_rate > 80 GROUP BY zone
