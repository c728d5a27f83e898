-- One delivered level per key (missing pressures equal), the latest landing winning, then the lowest seq.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir"
FROM (
WITH l AS (SELECT delivery_id, seq, station, timezone('UTC', date) AS time,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       coalesce(CASE WHEN isnan(geopotential_height) THEN NULL ELSE geopotential_height END,
                CASE WHEN isnan(height) THEN NULL ELSE height END) AS gph,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
       CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS td,
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS wspd,
       CASE WHEN isnan(direction) THEN NULL ELSE direction END AS wdir FROM level_batches),
r AS (SELECT l.*, row_number() OVER (PARTITION BY l.station, l.time, l.pressure
                                     ORDER BY d.landed_at DESC, l.delivery_id DESC, l.seq) AS rn
      FROM l JOIN deliveries d USING (delivery_id)),
dd AS (SELECT station, time, pressure, gph, t, td, wspd, wdir FROM r WHERE rn = 1)
SELECT * FROM dd
) q
