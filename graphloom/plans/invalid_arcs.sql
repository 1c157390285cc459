WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0)
SELECT src, dst, weight, CASE WHEN src NOT IN (SELECT id FROM nv) THEN 'unknown_src'
  WHEN dst NOT IN (SELECT id FROM nv) THEN 'unknown_dst'
  WHEN weight IS NULL THEN 'null_weight' ELSE 'negative_weight' END AS reason
FROM arcs WHERE src NOT IN (SELECT id FROM nv) OR dst NOT IN (SELECT id FROM nv) OR weight IS NULL OR weight < 0
