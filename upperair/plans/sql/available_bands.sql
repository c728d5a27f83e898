-- Bands of the 30d presence table in order of first appearance.
SELECT band, CAST(row_number() OVER (ORDER BY first_date, band) AS INTEGER) AS position, first_date FROM (
  SELECT band, min(date) AS first_date FROM (
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label),
p AS (SELECT DISTINCT window_label, station, date_trunc('hour', ts) AS cycle, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500' WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band
      FROM w WHERE hour(ts) IN (0, 12)),
c AS (SELECT window_label, CAST(cycle AS DATE) AS date, band, count(*) AS k
      FROM p WHERE band IS NOT NULL GROUP BY window_label, CAST(cycle AS DATE), band)
SELECT c.window_label, c.date, c.band, CAST(100 AS DOUBLE) * c.k / (2 * n.n) AS pct_present
FROM c JOIN n USING (window_label)
  ) m WHERE window_label = '30d' GROUP BY band) f
