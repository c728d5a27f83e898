-- Keys delivered more than once and whether their copies differ.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."copies", q."deliveries", q."conflicting"
FROM (
WITH l AS (SELECT delivery_id, seq, station, timezone('UTC', date) AS time,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       coalesce(CASE WHEN isnan(geopotential_height) THEN NULL ELSE geopotential_height END,
                CASE WHEN isnan(height) THEN NULL ELSE height END) AS gph,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
       CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS td,
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS wspd,
       CASE WHEN isnan(direction) THEN NULL ELSE direction END AS wdir FROM level_batches)
SELECT station, time, pressure, count(*) AS copies, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT {'gph': gph, 't': t, 'td': td, 'wspd': wspd, 'wdir': wdir}) > 1 AS conflicting
FROM l GROUP BY station, time, pressure HAVING count(*) >= 2
) q
