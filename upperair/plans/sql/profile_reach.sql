-- Per window and station: 00/12 UTC launches, those with a level below 200 hPa, and their share.
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label),
l AS (SELECT window_label, station, date_trunc('hour', ts) AS cycle, min(pressure) AS top
      FROM w WHERE hour(ts) IN (0, 12) GROUP BY window_label, station, cycle)
SELECT window_label, station, count(*) AS launches, count(*) FILTER (WHERE top < 200) AS reached,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE top < 200) / count(*) AS pct_reached
FROM l GROUP BY window_label, station
