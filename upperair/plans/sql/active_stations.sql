-- Active inventory IDs with prefixes US, RQM, GQM and last year 2025.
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
     FROM f)
SELECT stnid FROM inv WHERE (starts_with(stnid, 'US') OR starts_with(stnid, 'RQM') OR starts_with(stnid, 'GQM')) AND end_year = 2025
