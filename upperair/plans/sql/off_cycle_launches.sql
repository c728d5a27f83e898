-- Per station, synoptic and off-cycle launches in the 30d window.
WITH s AS (SELECT station, timezone('UTC', time) AS ts FROM soundings
      WHERE time BETWEEN TIMESTAMPTZ '2025-05-31 12:00:00+00' AND TIMESTAMPTZ '2025-06-30 12:00:00+00'),
x AS (SELECT DISTINCT station, date_trunc('hour', ts) AS launch FROM s)
SELECT station, count(*) FILTER (WHERE hour(launch) IN (0, 12)) AS synoptic,
       count(*) FILTER (WHERE hour(launch) NOT IN (0, 12)) AS off_cycle
FROM x GROUP BY station
