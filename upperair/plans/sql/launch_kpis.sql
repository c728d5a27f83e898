-- Headline figures of the 7d window.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT timezone('UTC', q."latest_cycle") AS "latest_cycle", q."stations_reporting", q."pct_reporting", q."pct_text", q."cycles"
FROM (
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label),
c AS (SELECT window_label, date_trunc('hour', ts) AS cycle, count(DISTINCT station) AS k
      FROM w WHERE hour(ts) IN (0, 12) GROUP BY window_label, cycle),
l AS (SELECT c.cycle, CAST(c.k AS INTEGER) AS stations_reporting, CAST(100 AS DOUBLE) * c.k / n.n AS pct
      FROM c JOIN n USING (window_label) WHERE c.window_label = '7d')
SELECT timezone('UTC', cycle) AS latest_cycle, stations_reporting, pct AS pct_reporting,
       printf('%.1f', pct) || '%' AS pct_text, (SELECT count(DISTINCT cycle) FROM l) AS cycles
FROM l WHERE cycle = (SELECT max(cycle) FROM l)
) q
