-- Per station and band over the 30d window: days compared and mean gap of t to the other stations' at the same day and pressure.
WITH l AS (SELECT station, CAST(timezone('UTC', time) AS DATE) AS date, CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850' WHEN pressure BETWEEN 500 AND 850 THEN '850_500' WHEN pressure BETWEEN 200 AND 500 THEN '500_200' WHEN pressure < 200 THEN 'lt_200' END AS band, pressure, t FROM soundings
           WHERE time BETWEEN TIMESTAMPTZ '2025-05-31 12:00:00+00' AND TIMESTAMPTZ '2025-06-30 12:00:00+00'),
k AS (SELECT * FROM l WHERE band IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)),
o AS (SELECT station, date, pressure, any_value(band) AS band, avg(t) AS own FROM k GROUP BY station, date, pressure),
g AS (SELECT a.station, a.date, a.band, a.pressure, a.own - avg(b.own) AS gap FROM o a JOIN o b ON a.date = b.date AND a.pressure = b.pressure AND a.station <> b.station
      GROUP BY a.station, a.date, a.band, a.pressure, a.own)
SELECT station, band, count(DISTINCT date) AS days, round(avg(gap), 6) AS mean_bias FROM g GROUP BY station, band
