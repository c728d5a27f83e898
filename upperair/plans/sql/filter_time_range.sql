-- Stored soundings from 2025-05-31 12:00 to 2025-06-30 12:00 UTC inclusive.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir"
FROM (
SELECT * FROM soundings
WHERE time BETWEEN TIMESTAMPTZ '2025-05-31 12:00:00+00' AND TIMESTAMPTZ '2025-06-30 12:00:00+00'
) q
