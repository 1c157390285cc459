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
rs AS (SELECT col0 AS reset FROM (VALUES (1 - 0.70::DOUBLE), (1 - 0.75::DOUBLE), (1 - 0.80::DOUBLE), (1 - 0.85::DOUBLE), (1 - 0.90::DOUBLE), (1 - 0.95::DOUBLE)) t),
od AS (SELECT src, count(*) AS deg FROM edges GROUP BY src),
r0 AS (SELECT rs.reset, v.id, 1.0::DOUBLE AS rank FROM verts v, rs),
-- for i in 1..11
r{i} AS MATERIALIZED (
  SELECT b.reset, b.id, b.reset + (1 - b.reset) * coalesce(s.s, 0) AS rank
  FROM r0 b LEFT JOIN (
    SELECT p.reset, e.dst, sum(p.rank / od.deg) AS s
    FROM edges e JOIN r{i-1} p ON e.src = p.id JOIN od ON e.src = od.src
    GROUP BY p.reset, e.dst) s ON s.reset = b.reset AND s.dst = b.id),
-- end
sw AS (SELECT round(1 - reset, 2) AS damping, id, pagerank FROM (SELECT reset, id, rank * count(*) OVER (PARTITION BY reset) / sum(rank) OVER (PARTITION BY reset) AS pagerank FROM r11))
SELECT damping, id, pagerank FROM sw
