-- Stored soundings with launch cycle and UTC date.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir", timezone('UTC', q."cycle") AS "cycle", q."date"
FROM (
SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS cycle,
       CAST(timezone('UTC', time) AS DATE) AS date
FROM soundings
) q
