-- Delivered levels of listed stations.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."delivery_id", q."seq", q."station", timezone('UTC', q."time") AS "time", q."pressure", q."gph", q."t", q."td", q."wspd", q."wdir"
FROM (
WITH listed AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station
           FROM station_list_lines WHERE NOT starts_with(line, '#')
           AND trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')
SELECT delivery_id, seq, station, timezone('UTC', date) AS time,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       coalesce(CASE WHEN isnan(geopotential_height) THEN NULL ELSE geopotential_height END,
                CASE WHEN isnan(height) THEN NULL ELSE height END) AS gph,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
       CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS td,
       CASE WHEN isnan(speed) THEN NULL ELSE speed END AS wspd,
       CASE WHEN isnan(direction) THEN NULL ELSE direction END AS wdir FROM level_batches WHERE station IN (SELECT station FROM listed)
) q
