-- Per launch missed in the last 30 days, the nearest station that launched, by the haversine distance.
WITH f AS (SELECT line_no, line,
       nullif(trim(substr(line, 1, 11), ' ' || chr(9)), '') AS stnid,
       nullif(trim(substr(line, 12, 9), ' ' || chr(9)), '') AS lat,
       nullif(trim(substr(line, 21, 10), ' ' || chr(9)), '') AS lon,
       nullif(trim(substr(line, 31, 7), ' ' || chr(9)), '') AS elev,
       nullif(trim(substr(line, 38, 3), ' ' || chr(9)), '') AS state,
       nullif(trim(substr(line, 41, 30), ' ' || chr(9)), '') AS city,
       nullif(trim(substr(line, 71, 6), ' ' || chr(9)), '') AS start_year,
       nullif(trim(substr(line, 77, 5), ' ' || chr(9)), '') AS end_year,
       nullif(trim(substr(line, 82, 8), ' ' || chr(9)), '') AS data
     FROM inventory_lines WHERE line_no > 3 AND trim(line, ' ' || chr(9)) <> ''),
inv AS (SELECT line_no, line, stnid,
       CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(elev, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(elev AS DOUBLE) END AS elev,
       state, city,
       CASE WHEN regexp_full_match(start_year, '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS start_year,
       CASE WHEN regexp_full_match(end_year, '[+-]?[0-9]+') THEN TRY_CAST(end_year AS INTEGER) END AS end_year,
       CASE WHEN regexp_full_match(data, '[+-]?[0-9]+') THEN TRY_CAST(data AS INTEGER) END AS data
     FROM f),
place AS (SELECT stnid AS station, arg_min(struct_pack(lat := lat, lon := lon), line_no) AS p FROM inv GROUP BY stnid),
s AS (SELECT station, timezone('UTC', time) AS ts FROM soundings
      WHERE time BETWEEN TIMESTAMPTZ '2025-05-31 12:00:00+00' AND TIMESTAMPTZ '2025-06-30 12:00:00+00'),
st AS (SELECT DISTINCT station, p.lat AS lat, p.lon AS lon FROM s JOIN place USING (station)
       WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180),
flown AS (SELECT DISTINCT station, date_trunc('hour', ts) AS cycle, lat, lon FROM s JOIN st USING (station) WHERE hour(ts) IN (0, 12)),
missed AS (SELECT st.*, g.cycle FROM st, generate_series(TIMESTAMP '2025-05-31 12:00:00', TIMESTAMP '2025-06-30 12:00:00', INTERVAL 12 HOUR) g(cycle)
           WHERE NOT EXISTS (SELECT 1 FROM flown f WHERE f.station = st.station AND f.cycle = g.cycle)),
d AS (SELECT m.station, m.cycle, f.station AS nearest,
             CASE WHEN f.station IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(sin(radians(f.lat - m.lat) / 2) ** 2
                 + cos(radians(m.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - m.lon) / 2) ** 2))) END AS km
      FROM missed m LEFT JOIN flown f USING (cycle))
SELECT station, cycle, nearest, round(km, 6) AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY station, cycle ORDER BY km, nearest) = 1
