-- Raw zone spellings with their normalized form and canonical spelling.
WITH z AS (SELECT zone, count(*) AS n_readings,
             lower(regexp_replace(trim(nfc_normalize(zone), ' 	
'), '\s+', ' ', 'g')) AS zone_normalized
           FROM readings WHERE zone IS NOT NULL GROUP BY zone)
SELECT zone, n_readings, zone_normalized,
  first(zone ORDER BY n_readings DESC, zone ASC) OVER (PARTITION BY zone_normalized) AS canonical_zone,
  count(*) OVER (PARTITION BY zone_normalized) AS n_variants
FROM z
