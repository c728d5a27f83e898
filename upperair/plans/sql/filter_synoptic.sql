-- Stored soundings in the 00 and 12 UTC hours.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir"
FROM (
SELECT * FROM soundings WHERE hour(timezone('UTC', time)) IN (0, 12)
) q
