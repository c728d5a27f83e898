-- Configured station IDs.
WITH listed AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station
           FROM station_list_lines WHERE NOT starts_with(line, '#')
           AND trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')
SELECT station FROM listed
