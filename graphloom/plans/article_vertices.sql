WITH art AS (
  SELECT line_id, source_file, line_no, line, file_time, trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t
  FROM article_lines),
art_p AS (
  SELECT line_id, regexp_extract(t, '^([^ \t\n\x0B\f\r]+)', 1) AS id,
         regexp_replace(t, '^[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+', '') AS name
  FROM art WHERE t <> '' AND regexp_matches(t, '[ \t\n\x0B\f\r]')),
verts AS (
  SELECT id, arg_max(name, line_id) AS name, max(line_id) AS line_id
  FROM art_p GROUP BY id)
SELECT id, name, line_id FROM verts
