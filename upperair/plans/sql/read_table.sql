-- The stored soundings as they are.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir"
FROM (
SELECT station, time, pressure, gph, t, td, wspd, wdir FROM soundings
) q
