-- Congested readings per zone, busiest first.
SELECT zone, count(*) AS congestion_incidents FROM readings WHERE occupancy_rate > 80 GROUP BY zone ORDER BY congestion_incidents DESC, zone ASC NULLS LAST
