-- Mean speed per road type over readings.
SELECT road_type, avg(average_speed) AS avg_speed FROM readings GROUP BY road_type
