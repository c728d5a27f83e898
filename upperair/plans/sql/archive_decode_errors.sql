-- Archive lines that decode neither as header nor as level, or levels without a decodable header.
WITH x AS (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS l FROM archive_lines),
c AS (SELECT *, trim(l) = '' AS blank, starts_with(l, '#') AS is_header,
        max(CASE WHEN starts_with(l, '#') THEN line_no END)
          OVER (PARTITION BY path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr_no
      FROM x),
h AS (SELECT path, line_no AS hdr_no, trim(substr(l, 2, 11), ' ') AS station,
        length(l) >= 36 AND regexp_full_match(substr(l, 14, 4), '[0-9]{4}')
        AND regexp_full_match(substr(l, 19, 2), '[0-9]{2}') AND regexp_full_match(substr(l, 22, 2), '[0-9]{2}')
        AND regexp_full_match(substr(l, 25, 2), '[0-9]{2}')
        AND try_strptime(substr(l, 14, 4) || substr(l, 19, 2) || substr(l, 22, 2), '%Y%m%d') IS NOT NULL
        AND (TRY_CAST(substr(l, 25, 2) AS INTEGER) <= 23 OR substr(l, 25, 2) = '99') AS ok,
        TRY_CAST(substr(l, 25, 2) AS INTEGER) AS hour,
        substr(l, 14, 4) || '-' || substr(l, 19, 2) || '-' || substr(l, 22, 2) AS day
      FROM c WHERE is_header),
v AS (SELECT c.*, h.station, coalesce(h.ok, false) AS hdr_ok, h.hour, h.day,
        NOT c.is_header AND NOT c.blank AND length(c.l) >= 51
        AND regexp_full_match(trim(substr(c.l, 10, 6), ' '), '-?[0-9]+')
        AND regexp_full_match(trim(substr(c.l, 17, 5), ' '), '-?[0-9]+')
        AND regexp_full_match(trim(substr(c.l, 23, 5), ' '), '-?[0-9]+')
        AND regexp_full_match(trim(substr(c.l, 35, 5), ' '), '-?[0-9]+')
        AND regexp_full_match(trim(substr(c.l, 41, 5), ' '), '-?[0-9]+')
        AND regexp_full_match(trim(substr(c.l, 47, 5), ' '), '-?[0-9]+') AS level_ok,
        c.is_header AND coalesce(h.ok, false) AND c.line_no = h.hdr_no AS own_ok
      FROM c LEFT JOIN h USING (path, hdr_no))
SELECT path, line_no, line FROM v
WHERE NOT blank AND ((is_header AND NOT own_ok) OR (NOT is_header AND NOT level_ok) OR (level_ok AND NOT hdr_ok))
