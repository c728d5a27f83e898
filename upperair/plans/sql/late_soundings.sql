-- Soundings an earlier delivery's requested range covered but did not hold.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", timezone('UTC', q."first_landed") AS "first_landed", q."delay_hours"
FROM (
WITH l AS (SELECT DISTINCT delivery_id, station, timezone('UTC', date) AS time FROM level_batches),
f AS (SELECT l.station, l.time, min(d.landed_at) AS first_landed FROM l JOIN deliveries d USING (delivery_id)
      GROUP BY l.station, l.time)
SELECT f.station, f.time, f.first_landed,
       (epoch_us(f.first_landed) - epoch_us(f.time)) / 3600000000.0 AS delay_hours
FROM f WHERE EXISTS (SELECT 1 FROM deliveries d WHERE d.station = f.station AND d.landed_at < f.first_landed
                     AND f.time BETWEEN d.window_start AND d.window_end)
) q
