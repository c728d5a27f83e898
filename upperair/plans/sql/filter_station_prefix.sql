-- 30d uptime rows of stations whose ID starts with USM9000.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."station", timezone('UTC', q."last_seen") AS "last_seen", q."days_since_last"
FROM (
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label)
SELECT station, last_seen, days_since_last FROM (
SELECT window_label, station, max(time) AS last_seen,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2025-07-01') AS DOUBLE) AS days_since_last
FROM w GROUP BY window_label, station
) u WHERE window_label = '30d' AND starts_with(station, 'USM9000')
) q
