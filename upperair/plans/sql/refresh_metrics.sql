-- Rows written per window label and metric table by a refresh of all six windows.
WITH b(window_label, days) AS (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', 181), ('1yr', 365)),
bounds AS (SELECT window_label, TIMESTAMP '2025-06-30 12:00:00' - to_days(days) AS lo, TIMESTAMP '2025-06-30 12:00:00' AS hi FROM b),
s AS (SELECT station, timezone('UTC', time) AS ts, pressure, gph, t, td, wspd, wdir, time FROM soundings),
w AS (SELECT bounds.window_label, s.* FROM s JOIN bounds ON s.ts BETWEEN bounds.lo AND bounds.hi),
n AS (SELECT window_label, count(DISTINCT station) AS n FROM w GROUP BY window_label),
lc AS (SELECT window_label, count(*) AS k FROM (SELECT DISTINCT window_label, date_trunc('hour', ts) AS c
       FROM w WHERE hour(ts) IN (0, 12)) x GROUP BY window_label),
mb AS (SELECT window_label, count(*) AS k FROM (SELECT DISTINCT window_label, CAST(date_trunc('hour', ts) AS DATE) AS d, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500' WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band
       FROM w WHERE hour(ts) IN (0, 12)) x WHERE band IS NOT NULL GROUP BY window_label),
bs AS (SELECT window_label, count(*) AS k FROM (SELECT DISTINCT window_label, CAST(ts AS DATE) AS d, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500' WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band
       FROM w) x WHERE band IS NOT NULL GROUP BY window_label),
su AS (SELECT window_label, count(DISTINCT station) AS k FROM w GROUP BY window_label),
t(table_name) AS (VALUES ('launches_by_cycle'), ('missingness_by_band'), ('band_stats_daily'), ('station_uptime')),
counts AS (SELECT window_label, 'launches_by_cycle' AS table_name, k FROM lc
           UNION ALL SELECT window_label, 'missingness_by_band', k FROM mb
           UNION ALL SELECT window_label, 'band_stats_daily', k FROM bs
           UNION ALL SELECT window_label, 'station_uptime', k FROM su)
SELECT b.window_label, t.table_name, CAST(coalesce(counts.k, 0) AS BIGINT) AS rows
FROM b CROSS JOIN t LEFT JOIN counts ON counts.window_label = b.window_label AND counts.table_name = t.table_name
