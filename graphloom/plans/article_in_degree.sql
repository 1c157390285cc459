WITH art AS (
  SELECT line_id, source_file, line_no, line, file_time, trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t
  FROM article_lines),
art_p AS (
  SELECT line_id, regexp_extract(t, '^([^ \t\n\x0B\f\r]+)', 1) AS id,
         regexp_replace(t, '^[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+', '') AS name
  FROM art WHERE t <> '' AND regexp_matches(t, '[ \t\n\x0B\f\r]')),
verts AS (
  SELECT id, arg_max(name, line_id) AS name, max(line_id) AS line_id
  FROM art_p GROUP BY id),
lnk AS (
  SELECT line_id, source_file, line_no, line, file_time,
         trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t,
         regexp_split_to_array(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '[ \t\n\x0B\f\r]+') AS f
  FROM link_lines),
lnk_p AS (SELECT line_id, f[1] AS src, f[2] AS dst, file_time FROM lnk WHERE t <> '' AND len(f) = 2),
edges AS (
  SELECT line_id, src, dst FROM lnk_p
  WHERE src IN (SELECT id FROM verts) AND dst IN (SELECT id FROM verts)),
deg AS (SELECT v.id, v.name,
  (SELECT count(*) FROM edges e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_degree FROM verts v)
SELECT id, in_degree FROM deg
