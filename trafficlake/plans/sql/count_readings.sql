-- Number of readings, every row counted.
SELECT count(*) AS event_count FROM readings
