-- Listed stations with no row in the 30d window.
WITH listed AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station
           FROM station_list_lines WHERE NOT starts_with(line, '#')
           AND trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''), s AS (SELECT station, timezone('UTC', time) AS ts FROM soundings
      WHERE time BETWEEN TIMESTAMPTZ '2025-05-31 12:00:00+00' AND TIMESTAMPTZ '2025-06-30 12:00:00+00')
SELECT station FROM listed WHERE station NOT IN (SELECT station FROM s)
