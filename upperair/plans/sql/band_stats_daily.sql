-- Exact interpolated median and p95 of t, td and wind per window, day and band (6 decimals).
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label)
SELECT window_label, CAST(ts AS DATE) AS date, band,
       round(quantile_cont(t, 0.5), 6) AS t_med, round(quantile_cont(t, 0.95), 6) AS t_p95,
       round(quantile_cont(td, 0.5), 6) AS td_med, round(quantile_cont(td, 0.95), 6) AS td_p95,
       round(quantile_cont(wspd, 0.5), 6) AS wind_med, round(quantile_cont(wspd, 0.95), 6) AS wind_p95
FROM (SELECT *, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500' WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band FROM w) x WHERE band IS NOT NULL
GROUP BY window_label, CAST(ts AS DATE), band
