WITH lnk AS (
  SELECT line_id, source_file, line_no, line, file_time,
         trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t,
         regexp_split_to_array(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '[ \t\n\x0B\f\r]+') AS f
  FROM link_lines),
lnk_p AS (SELECT line_id, f[1] AS src, f[2] AS dst, file_time FROM lnk WHERE t <> '' AND len(f) = 2)
SELECT line_id, src, dst, file_time FROM lnk_p
