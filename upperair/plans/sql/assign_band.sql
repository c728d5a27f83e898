-- Stored soundings with their pressure band.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir", q."band"
FROM (
SELECT *, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500'
               WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band
FROM soundings
) q
