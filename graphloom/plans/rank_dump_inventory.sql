WITH rd AS (
  SELECT dump_line_id, file_path, line_no, line, trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t,
         regexp_extract(file_path, '([^/]*)$', 1) AS base FROM rank_dumps),
rc AS (
  SELECT *, regexp_matches(base, '^dist_[0-9][.][0-9][0-9][.]txt$') AS counted,
         CASE WHEN regexp_matches(base, '^dist_[0-9][.][0-9][0-9][.]txt$') THEN CAST(substr(base, 6, 4) AS DOUBLE) END AS damping,
         CASE WHEN regexp_matches(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DOUBLE) END AS v
  FROM rd),
acc AS (SELECT dump_line_id, file_path, damping, v AS pagerank FROM rc WHERE counted AND v IS NOT NULL AND isfinite(v))
SELECT file_path, bool_or(counted) AS counted, max(damping) AS damping, count(*) AS lines,
  count(*) FILTER (WHERE counted AND v IS NOT NULL AND isfinite(v)) AS accepted,
  count(*) FILTER (WHERE counted AND t <> '' AND (v IS NULL OR NOT isfinite(v))) AS rejected,
  count(*) FILTER (WHERE counted AND t = '') AS blank
FROM rc GROUP BY file_path
