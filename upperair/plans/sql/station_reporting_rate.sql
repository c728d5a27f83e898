-- Share of each window's 00/12 UTC instants a station reported.
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label),
e AS (SELECT window_label, CAST(count(*) AS INTEGER) AS expected
      FROM bounds, generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2025-12-31 12:00:00', INTERVAL 12 HOUR) g(c)
      WHERE g.c BETWEEN bounds.lo AND bounds.hi GROUP BY window_label),
st AS (SELECT DISTINCT window_label, station FROM w),
r AS (SELECT window_label, station, count(DISTINCT date_trunc('hour', ts)) AS k
      FROM w WHERE hour(ts) IN (0, 12) GROUP BY window_label, station)
SELECT st.window_label, st.station, CAST(coalesce(r.k, 0) AS INTEGER) AS cycles_reported,
       e.expected AS cycles_expected, CAST(100 AS DOUBLE) * coalesce(r.k, 0) / e.expected AS pct
FROM st JOIN e USING (window_label) LEFT JOIN r USING (window_label, station)
