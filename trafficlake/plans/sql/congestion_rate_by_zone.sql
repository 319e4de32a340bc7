-- Share of measured readings that are congested, per zone.
SELECT zone, count(*) AS n_readings, count(occupancy_rate) AS n_measured,
  CAST(count(*) FILTER (WHERE occupancy_rate > 80) AS BIGINT) AS congestion_incidents,
  CASE WHEN count(occupancy_rate) > 0 THEN count(*) FILTER (WHERE occupancy_rate > 80) / count(occupancy_rate) END AS congestion_rate
FROM readings GROUP BY zone
