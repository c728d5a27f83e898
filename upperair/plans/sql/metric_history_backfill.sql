-- Daily seven-day reporting figures for ends 2025-06-01 12:00 to 2025-06-30 12:00 UTC.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT timezone('UTC', q."end_time") AS "end_time", q."stations", q."cycles", q."mean_pct"
FROM (
WITH e AS (SELECT e FROM generate_series(TIMESTAMP '2025-06-01 12:00:00', TIMESTAMP '2025-06-30 12:00:00', INTERVAL 1 DAY) g(e)),
s AS (SELECT station, timezone('UTC', time) AS ts FROM soundings),
w AS (SELECT e.e, s.station, s.ts FROM e JOIN s ON s.ts BETWEEN e.e - INTERVAL 7 DAY AND e.e),
n AS (SELECT e, count(DISTINCT station) AS n FROM w GROUP BY e),
c AS (SELECT e, date_trunc('hour', ts) AS cycle, count(DISTINCT station) AS k FROM w
      WHERE hour(ts) IN (0, 12) GROUP BY e, cycle),
m AS (SELECT c.e, count(*) AS cycles, avg(CAST(100 AS DOUBLE) * c.k / n.n) AS mean_pct FROM c JOIN n USING (e) GROUP BY c.e)
SELECT timezone('UTC', e.e) AS end_time, coalesce(n.n, 0) AS stations, coalesce(m.cycles, 0) AS cycles, m.mean_pct
FROM e LEFT JOIN n USING (e) LEFT JOIN m USING (e)
) q
